"""Running user code shipped at run time."""

from __future__ import annotations

import os
import zipfile

from loadwright.functions import user_code


def write(path, text):
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_module_function_applies_to_every_value(spark, tmp_path):
    # made-up user modules for the test: the second imports the first
    base = write(tmp_path / "tmod_base.py", "def tag(v):\n    return '<' + str(v) + '>'\n")
    chain = write(tmp_path / "tmod_chain.py", "from tmod_base import tag\n\ndef wrap(v):\n    return 'w' + tag(v)\n")
    df = spark.createDataFrame([(1, "a"), (2, None), (3, " B ")], "id long, v string")
    out = user_code.apply_module_function(df, "v", "tmod_chain:wrap", py_files=[str(base), str(chain)])
    assert sorted((r.id, r.transformed) for r in out.collect()) == [(1, "w<a>"), (2, "w<None>"), (3, "w< B >")]
    shipped = set(user_code._shipped_for(spark))
    user_code.apply_module_function(df, "v", "tmod_chain:wrap", py_files=[str(base), str(chain)]).collect()
    assert set(user_code._shipped_for(spark)) == shipped


def test_packaged_function_runs_batch_by_batch(spark, tmp_path):
    # a made-up user library packed as an archive
    src = tmp_path / "src"
    os.makedirs(src / "tlib")
    write(
        src / "tlib" / "__init__.py",
        "import pandas as pd\n\ndef double(batch):\n    return pd.DataFrame({'id': batch['id'], 'twice': batch['id'] * 2})\n",
    )
    archive = tmp_path / "tlib.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        zf.write(src / "tlib" / "__init__.py", "tlib/__init__.py")
    df = spark.range(0, 1000, numPartitions=4)
    out = user_code.apply_packaged_function(df, "tlib:double", "id long, twice long", archives=[str(archive)])
    rows = out.collect()
    assert len(rows) == 1000 and all(r.twice == 2 * r.id for r in rows)
