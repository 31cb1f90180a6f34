"""A registry of people with lasting entity keys, extended delivery by delivery.

Newly delivered people are compared with each other and with those registered, who are not
compared again. Links and known entities together form groups; each goes by the key of
its first person, so an entity keeps its key unless it turns out to belong to an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.graph import connected_components
from loadwright.operators.loads import append_table, quoted, replace_table, table_exists
from loadwright.workspace import materialize
MERGED_SCHEMA = "source string, entity struct<source: string, person_id: bigint>, merged_into struct<source: string, person_id: bigint>"
