-- The JSON array in `compact` with spaced separators and ASCII escapes; null if it is empty.
array_to_string(list_transform(regexp_extract_all(nullif(compact, '[]'), '"(?:[^"\\]|\\.)*"|[^"]'), lambda token:
    CASE WHEN token IN (',', ':') THEN token || ' '
    ELSE array_to_string(list_transform(regexp_extract_all(token, '\\u....|\\.|.'), lambda piece:
        CASE WHEN starts_with(piece, '\u') THEN lower(piece)
             WHEN unicode(piece) < 127 THEN piece
             WHEN unicode(piece) < 65536 THEN printf('\u%04x', unicode(piece))
             ELSE printf('\u%04x\u%04x', 55232 + unicode(piece) // 1024, 56320 + unicode(piece) % 1024) END), '')
    END), '')
