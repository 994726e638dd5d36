-- Change log entries with their metadata as JSON, null if it does not parse.
SELECT *, try_cast(metadata AS JSON) AS parsed FROM change_log
