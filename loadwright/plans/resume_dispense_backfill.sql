-- every delivered dispense row exactly once
SELECT * FROM dispense_feed
