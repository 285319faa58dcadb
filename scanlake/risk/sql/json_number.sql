-- The JSON value in the column number as a double; null if it is of another kind.
CASE WHEN json_type(number) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN number::DOUBLE END
