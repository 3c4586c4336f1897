-- DuckDB's names for the kinds of JSON value. An unsigned integer may not fit 64 signed bits.
SELECT * FROM (VALUES
    ('NULL', false, 'NoneType'), ('BOOLEAN', false, 'bool'), ('BIGINT', true, 'int'),
    ('UBIGINT', true, 'int'), ('UBIGINT', false, 'float'), ('DOUBLE', true, 'float'),
    ('DOUBLE', false, 'float'), ('VARCHAR', false, 'str'), ('ARRAY', false, 'list'),
    ('OBJECT', false, 'dict')
) AS names(type, fits, kind)
