"""DuckDB reference SQL that computes the expected restaurant query results from the raw tables."""

from tablewright.plans.sql_terms import lower_trim_sql

MENU_ITEMS = "SELECT id, unnest(string_split(serves, ',')) AS food FROM restaurant"

FOODS_SERVED = f"""
SELECT DISTINCT id, {lower_trim_sql("food")} AS food FROM ({MENU_ITEMS}) WHERE id IS NOT NULL AND trim(food, ' ') <> ''
"""

FREQUENT_FOOD_SETS = f"""
WITH served AS ({FOODS_SERVED}),
support AS (SELECT greatest(3, (count(DISTINCT id) + 99) // 100) FROM served),
twos AS (
    SELECT id, s.food || ',' || more.food AS foods, more.food FROM served s JOIN served more USING (id)
    WHERE s.food < more.food QUALIFY count(*) OVER (PARTITION BY s.food, more.food) >= (FROM support)
), threes AS (
    SELECT id, s.foods || ',' || more.food AS foods, more.food FROM twos s JOIN served more USING (id)
    WHERE s.food < more.food QUALIFY count(*) OVER (PARTITION BY s.foods, more.food) >= (FROM support)
), fours AS (
    SELECT id, s.foods || ',' || more.food AS foods, more.food FROM threes s JOIN served more USING (id)
    WHERE s.food < more.food QUALIFY count(*) OVER (PARTITION BY s.foods, more.food) >= (FROM support)
)
SELECT foods, CAST(len(string_split(foods, ',')) AS INTEGER) AS food_count, count(*) AS restaurants
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY foods
"""

SIMILAR_MENUS = f"""
WITH served AS (SELECT *, count(*) OVER (PARTITION BY id) AS foods FROM ({FOODS_SERVED}) QUALIFY foods >= 5)
SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.foods + b.foods - count(*)) AS similarity
FROM served a JOIN served b ON a.food = b.food AND a.id < b.id
GROUP BY a.id, b.id, a.foods, b.foods
HAVING 5 * count(*) >= 4 * (a.foods + b.foods - count(*))
"""

# DuckDB averages decimals as floats, so use integer arithmetic to round the mean to nine decimal places.
SALARY_COUNTS_AND_MEANS = """
SELECT employed_at, salaries,
       CAST(sign(cents) * ((2 * abs(cents) * 10000000 + salaries) // (2 * salaries)) AS DECIMAL(28, 0))
           * CAST(0.000000001 AS DECIMAL(10, 9)) AS avg_salary
FROM (
    SELECT employed_at, count(salary) AS salaries, CAST(sum(salary) * 100 AS HUGEINT) AS cents
    FROM employee GROUP BY employed_at
)
"""

AVERAGE_SALARIES = f"SELECT employed_at, avg_salary FROM ({SALARY_COUNTS_AND_MEANS})"

SALARY_SPREADS = """
SELECT employed_at, count(pay) AS salaries, CAST(median(pay) AS DOUBLE) AS median_salary,
       CAST(median(abs(pay - middle)) AS DOUBLE) AS median_deviation
FROM (
    SELECT employed_at, CAST(salary AS DECIMAL(28, 4)) AS pay, median(pay) OVER (PARTITION BY employed_at) AS middle
    FROM employee
)
GROUP BY employed_at
"""

PAYROLLS = f"""
WITH ids AS (SELECT id FROM restaurant UNION SELECT employed_at FROM employee), served AS ({FOODS_SERVED})
SELECT id, id IN (SELECT id FROM restaurant WHERE id IS NOT NULL) AS listed,
       (SELECT count(*) FROM served WHERE served.id = ids.id) AS foods, count(employed_at) AS employees,
       CAST(sum(salary) AS DECIMAL(28, 2)) AS payroll, max(salary) AS top_salary
FROM ids LEFT JOIN employee ON employed_at = id
WHERE id IS NOT NULL
GROUP BY id
"""

SALARIES_BY_FOOD = f"""
SELECT food, count(DISTINCT id) AS restaurants, count(employed_at) AS employees, avg(salary) AS avg_salary
FROM ({FOODS_SERVED}) LEFT JOIN employee ON employed_at = id
GROUP BY food
"""
