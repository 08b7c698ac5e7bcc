CASE kind
    WHEN 'exact' THEN value = term
    WHEN 'range' THEN coalesce(value >= low_value, true) AND coalesce(value <= high_value, true)
    WHEN 'match' THEN regexp_matches(term, '[\p{L}\p{N}]') AND contains(
        ' ' || array_to_string(regexp_extract_all(lower(value), '[\p{L}\p{N}]+'), ' ') || ' ',
        ' ' || array_to_string(regexp_extract_all(lower(term), '[\p{L}\p{N}]+'), ' ') || ' ')
END
