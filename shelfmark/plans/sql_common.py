"""SQL fragments shared by the reference SQL of the queries (DuckDB dialect).

The reference SQL states each query's result in plain set-based SQL over the
raw library tables, so that tests can check the DataFrame plans independently.
"""

# One row per loan with its dates parsed strictly (exact yyyy-MM-dd real days).
LOANS_CTE = """loans AS (
  SELECT DISTINCT book_reader_id, book_id, reader_id,
    CASE WHEN regexp_full_match(borrow_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(borrow_date, '%Y-%m-%d')::DATE END AS borrow_date,
    CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(return_date, '%Y-%m-%d')::DATE END AS return_date
  FROM book_reader
)"""

# Whole-catalogue stock mean, rounded half away from zero with exact integer arithmetic.
ROUNDED_MEAN_CTE = """mean AS (
  SELECT CASE WHEN n = 0 THEN NULL
              WHEN s >= 0 THEN (2 * s + n) // (2 * n)
              ELSE -((2 * (-s) + n) // (2 * n)) END AS m
  FROM (SELECT sum(available_numbers)::HUGEINT AS s, count(available_numbers)::HUGEINT AS n FROM book) t
)"""
