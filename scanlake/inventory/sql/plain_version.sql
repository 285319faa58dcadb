-- A sort key for the column version if it is plain, and otherwise null.
CASE WHEN regexp_full_match(version, 'v?[0-9]{1,18}(\.[0-9]{1,18})*')
    THEN string_split(ltrim(version, 'v'), '.')
        .list_transform(lambda part: lpad(part, 18, '0')).array_to_string('').rtrim('0')
END
