-- The instant that `text` spells, or null.
CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text || ' 00:00:00Z' AS TIMESTAMPTZ)
     WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]\d\d(:[0-5]\d)?)?')
     THEN try_cast(regexp_replace(text, '(\.\d{6})\d+', '\1')
                   || if(regexp_matches(text[20:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
END
