"""Staff, team and department reports.

Department names are free text on the staff side, so staff match a
department when both names, trimmed and ignoring case, are equal. Salaries
are whole numbers; comparisons with averages are exact (`salary * n > sum`)
and only the reported averages are rounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import money_to_double, norm_key, ratio_half_up, sum_money
from sparkmart.operators.relational import above_global_mean, above_group_mean, ties_at_extreme
from sparkmart.operators.scan import ntile_from_row_number, ranked_scan
from sparkmart.plans.orders import CURRENT_ORDERS_SQL, WS_SQL, completed_revenue, order_snapshot, half_up_sql
from sparkmart.sources import load


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load(spark, data_dir, name)


def _avg(sum_col, n_col):
    return ratio_half_up(F.col(sum_col), F.col(n_col)).cast("double")


def match_departments(staff: DataFrame, departments: DataFrame, how: str = "inner") -> DataFrame:
    """Join staff to departments on trimmed, case-insensitive names."""
    s = staff.withColumn("__dkey", norm_key("department"))
    d = departments.withColumn("__dkey", norm_key("dept_name"))
    return s.join(d, "__dkey", how)


# ---------------------------------------------------------------- teams ---


def team_sizes(staff: DataFrame) -> DataFrame:
    return staff.groupBy("team").agg(F.count(F.lit(1)).alias("members"))


def team_size_extremes(staff: DataFrame) -> DataFrame:
    """Teams at the maximum ('largest') and minimum ('smallest') headcount."""
    sizes = team_sizes(staff)
    big = ties_at_extreme(sizes, "members", largest=True).withColumn("kind", F.lit("largest"))
    small = ties_at_extreme(sizes, "members", largest=False).withColumn("kind", F.lit("smallest"))
    return big.unionByName(small).select("team", "kind", "members")


def run_team_size_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_size_extremes(_t(spark, data_dir, "staff"))


def highest_id_per_team(staff: DataFrame) -> DataFrame:
    """Highest employee id and headcount per team."""
    return staff.groupBy("team").agg(F.max("emp_id").alias("max_emp_id"), F.count(F.lit(1)).alias("members"))


def run_highest_id_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return highest_id_per_team(_t(spark, data_dir, "staff"))


def largest_team_members(staff: DataFrame) -> DataFrame:
    """Members of the team(s) with the largest headcount."""
    top = ties_at_extreme(team_sizes(staff), "members", largest=True).select("team")
    return staff.join(top, "team", "left_semi").select("emp_id", "name", "team")


def run_largest_team_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_team_members(_t(spark, data_dir, "staff"))


# ------------------------------------------------------------- salaries ---


def with_department_key(staff: DataFrame) -> DataFrame:
    return staff.withColumn("department", norm_key("department"))


def salary_above_department_avg(staff: DataFrame) -> DataFrame:
    """Staff paid more than their department's mean salary."""
    rows = with_department_key(staff).where(F.col("department").isNotNull())
    above = above_group_mean(rows, "salary", ["department"])
    return above.select("emp_id", "department", "salary", _avg("__sum", "__n").alias("dept_avg"))


def run_salary_above_department_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_above_department_avg(_t(spark, data_dir, "staff"))


def salary_above_global_avg(staff: DataFrame) -> DataFrame:
    """Staff paid more than the company-wide mean salary."""
    rows, s, n = above_global_mean(staff, "salary")
    avg = ratio_half_up(s, n).cast("double")
    return rows.select("emp_id", "salary", avg.alias("avg_salary"))


def run_salary_above_global_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_above_global_avg(_t(spark, data_dir, "staff"))


def lowest_paid_per_department(staff: DataFrame) -> DataFrame:
    """Lowest-paid member(s) of each department (NULL department one group)."""
    rows = with_department_key(staff)
    low = ties_at_extreme(rows, "salary", ["department"], largest=False)
    return low.select("department", "emp_id", "salary")


def run_lowest_paid_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return lowest_paid_per_department(_t(spark, data_dir, "staff"))


def departments_above_global_avg(staff: DataFrame) -> DataFrame:
    """Departments whose mean salary beats the company-wide mean."""
    paid = staff.where(F.col("salary").isNotNull())
    stats = paid.agg(F.sum("salary").alias("s"), F.count("salary").alias("n"))
    s, n = stats.select("s").scalar(), stats.select("n").scalar()
    rows = with_department_key(paid).where(F.col("department").isNotNull())
    depts = rows.groupBy("department").agg(F.sum("salary").alias("ds"), F.count("salary").alias("dn"))
    better = depts.where(F.col("ds") * n > s * F.col("dn"))
    return better.select("department", _avg("ds", "dn").alias("avg_salary"))


def run_departments_above_global_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return departments_above_global_avg(_t(spark, data_dir, "staff"))


def second_highest_department_total(staff: DataFrame) -> DataFrame:
    """Exactly the second department by total salary (ties by name)."""
    rows = with_department_key(staff).where(F.col("department").isNotNull())
    totals = rows.groupBy("department").agg(F.sum("salary").alias("total_salary"))
    ordered = totals.orderBy(F.col("total_salary").desc_nulls_last(), F.col("department").asc())
    return ordered.offset(1).limit(1)


def run_second_highest_department_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return second_highest_department_total(_t(spark, data_dir, "staff"))


def top_earners_above_dept_avg(staff: DataFrame) -> DataFrame:
    """Each department's top earners, kept only where they beat its mean."""
    rows = with_department_key(staff).where(F.col("department").isNotNull() & F.col("salary").isNotNull())
    stats = rows.groupBy("department").agg(
        F.max("salary").alias("__max"), F.sum("salary").alias("__sum"), F.count("salary").alias("__n")
    )
    joined = rows.join(stats, "department")
    top = joined.where((F.col("salary") == F.col("__max")) & (F.col("salary") * F.col("__n") > F.col("__sum")))
    return top.select("department", "emp_id", "salary", _avg("__sum", "__n").alias("dept_avg"))


def run_top_earners_above_dept_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_earners_above_dept_avg(_t(spark, data_dir, "staff"))


def salary_ranks_global(staff: DataFrame) -> DataFrame:
    """Company-wide row number, rank and dense rank by salary descending."""
    paid = staff.where(F.col("salary").isNotNull()).select("emp_id", "salary")
    ranked = ranked_scan(paid, segment=[], key="salary", descending=True, tiebreak=["emp_id"])
    return ranked.select(
        "emp_id", "salary",
        F.col("row_number").cast("int").alias("row_num"),
        F.col("rank").cast("int").alias("salary_rank"),
        F.col("dense_rank").cast("int").alias("salary_dense_rank"),
    )


def run_salary_ranks_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_ranks_global(_t(spark, data_dir, "staff"))


def salary_quartile_tiles(staff: DataFrame, buckets: int = 4) -> DataFrame:
    """Four near-equal buckets by salary descending (emp_id breaks ties)."""
    paid = staff.where(F.col("salary").isNotNull()).select("emp_id", "salary")
    ranked = ranked_scan(paid, segment=[], key="salary", descending=True, tiebreak=["emp_id"])
    total = paid.select(F.count(F.lit(1))).scalar()
    return ranked.select("emp_id", "salary", ntile_from_row_number(F.col("row_number"), total, buckets).alias("tile"))


def run_salary_quartile_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_quartile_tiles(_t(spark, data_dir, "staff"))


# ---------------------------------------------------------- departments ---


def staff_name_pattern_match(staff: DataFrame, pattern: str = "%r%") -> DataFrame:
    """Names matching a LIKE pattern, ignoring case."""
    return staff.where(F.col("name").ilike(pattern)).select("emp_id", "name")


def run_staff_name_pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_name_pattern_match(_t(spark, data_dir, "staff"))


def staff_outside_location(staff: DataFrame, departments: DataFrame, location: str = "Varnholt") -> DataFrame:
    """Staff whose matched department's known location differs from `location`."""
    joined = match_departments(staff, departments)
    away = joined.where(F.col("location").isNotNull() & (F.col("location") != F.lit(location)))
    return away.select("emp_id", "name", "dept_name", "location")


def run_staff_outside_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_outside_location(_t(spark, data_dir, "staff"), _t(spark, data_dir, "departments"))


def staff_without_department(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff with a missing or unmatched department, with the (NULL)
    department columns kept as typed NULLs."""
    s = staff.withColumn("__dkey", norm_key("department"))
    d = departments.select(norm_key("dept_name").alias("__dkey"))
    orphans = s.join(d, "__dkey", "left_anti")
    return orphans.select(
        "emp_id", "name", "department",
        F.lit(None).cast("bigint").alias("dept_id"), F.lit(None).cast("string").alias("location"),
    )


def run_staff_without_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_without_department(_t(spark, data_dir, "staff"), _t(spark, data_dir, "departments"))


def departments_without_staff(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments that no staff member belongs to."""
    d = departments.withColumn("__dkey", norm_key("dept_name"))
    s = staff.select(norm_key("department").alias("__dkey"))
    return d.join(s, "__dkey", "left_anti").select("dept_id", "dept_name", "location")


def run_departments_without_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return departments_without_staff(_t(spark, data_dir, "staff"), _t(spark, data_dir, "departments"))


def location_headcount(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff per department location; locations without staff show 0."""
    d = departments.select("location", norm_key("dept_name").alias("__dkey"))
    s = staff.select("emp_id", norm_key("department").alias("__dkey"))
    joined = d.join(s, "__dkey", "left")
    return joined.groupBy("location").agg(F.count("emp_id").alias("headcount"))


def run_location_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_headcount(_t(spark, data_dir, "staff"), _t(spark, data_dir, "departments"))


def department_staff_counters(
    staff: DataFrame, departments: DataFrame, high_salary: int = 100_000, veteran_before: dt.date = dt.date(2020, 1, 1)
) -> DataFrame:
    """Per department: staff, high earners and veterans (zeros when empty)."""
    joined = match_departments(staff, departments, "right")
    return joined.groupBy("dept_id", "dept_name").agg(
        F.count("emp_id").alias("staff"),
        F.count_if(F.col("salary") >= high_salary).cast("bigint").alias("high_earners"),
        F.count_if(F.col("hire_date") < F.lit(veteran_before)).cast("bigint").alias("veterans"),
    )


def run_department_staff_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_staff_counters(_t(spark, data_dir, "staff"), _t(spark, data_dir, "departments"))


def department_sales_ranking(feed: DataFrame, staff: DataFrame) -> DataFrame:
    """Sales reps ranked within their department by completed revenue.

    Orders are aggregated per rep first (partial aggregation, so a busy rep
    is reduced map-side); the windows then run over one row per rep, which
    is bounded by the size of the staff table.
    """
    rev = completed_revenue(order_snapshot(feed))
    rev = rev.where(F.col("sales_rep_id").isNotNull() & F.col("revenue").isNotNull())
    reps = rev.groupBy(F.col("sales_rep_id").alias("emp_id")).agg(sum_money("revenue").alias("rep_total"))
    members = with_department_key(staff).select("emp_id", "department")
    rows = reps.join(members, "emp_id", "inner")
    w = Window.partitionBy("department").orderBy(F.col("rep_total").desc())
    whole = Window.partitionBy("department")
    ranked = rows.select(
        "department", "emp_id", "rep_total",
        F.rank().over(w).alias("rep_rank"),
        F.sum("rep_total").over(w).alias("running_total"),
        F.sum("rep_total").over(whole).alias("dept_total"),
    )
    return ranked.select(
        "department", "emp_id", money_to_double("rep_total").alias("rep_total"),
        F.col("rep_rank").cast("int"), money_to_double("running_total").alias("running_total"),
        money_to_double("dept_total").alias("dept_total"),
    )


def run_department_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_sales_ranking(_t(spark, data_dir, "order_feed"), _t(spark, data_dir, "staff"))



def staff_above_location_avg(staff: DataFrame, departments: DataFrame, location: str = "Varnholt") -> DataFrame:
    """Staff anywhere who earn more than the mean salary at one location.

    A semi-join finds the staff of the location, so a department listed
    twice doesn't count its staff twice."""
    there = departments.where(F.col("location") == location).select(norm_key("dept_name").alias("department"))
    local = with_department_key(staff).join(there, "department", "left_semi")
    mean = local.agg(F.sum("salary").alias("s"), F.count("salary").alias("n"))
    total, n = mean.select("s").scalar(), mean.select("n").scalar()
    above = staff.where(F.col("salary") * n > total)
    return above.select("emp_id", "name", "salary", ratio_half_up(total, n).cast("double").alias("location_avg"))


def run_staff_above_location_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_above_location_avg(_t(spark, data_dir, "staff"), _t(spark, data_dir, "departments"))


def staff_of_qualifying_departments(
    staff: DataFrame, total_above: int = 100_000, minimum_above: int = 45_000, staff_above: int = 1
) -> DataFrame:
    """Staff of departments that pass a test on their salary total, lowest
    salary or headcount, with the result of each test."""
    rows = with_department_key(staff).where(F.col("department").isNotNull())
    tests = rows.groupBy("department").agg(
        F.coalesce(F.sum("salary") > total_above, F.lit(False)).alias("high_total"),
        F.coalesce(F.min("salary") > minimum_above, F.lit(False)).alias("high_minimum"),
        (F.count(F.lit(1)) > staff_above).alias("several_staff"),
    )
    passed = tests.where("high_total OR high_minimum OR several_staff")
    return rows.join(passed, "department").select(
        "emp_id", "name", "department", "salary", "high_total", "high_minimum", "several_staff"
    )


def run_staff_of_qualifying_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_of_qualifying_departments(_t(spark, data_dir, "staff"))


# ------------------------------------------------------ reference SQL ---
# DuckDB statements of what the reports return.

DEPT_KEY_SQL = f"lower(trim(department, {WS_SQL}))"
NAME_KEY_SQL = f"lower(trim(dept_name, {WS_SQL}))"

TEAM_SIZE_EXTREMES_SQL = """
WITH t AS (SELECT team, count(*) AS members FROM staff GROUP BY 1)
SELECT team, 'largest' AS kind, members FROM t WHERE members = (SELECT max(members) FROM t)
UNION ALL
SELECT team, 'smallest', members FROM t WHERE members = (SELECT min(members) FROM t)
"""

HIGHEST_ID_PER_TEAM_SQL = "SELECT team, max(emp_id) AS max_emp_id, count(*) AS members FROM staff GROUP BY 1"

LARGEST_TEAM_MEMBERS_SQL = """
WITH t AS (SELECT team, count(*) AS members FROM staff GROUP BY 1)
SELECT emp_id, name, team FROM staff WHERE team IN (SELECT team FROM t WHERE members = (SELECT max(members) FROM t))
"""

SALARY_ABOVE_DEPARTMENT_AVG_SQL = f"""
WITH s AS (SELECT emp_id, {DEPT_KEY_SQL} AS department, salary FROM staff
           WHERE department IS NOT NULL AND salary IS NOT NULL),
a AS (SELECT department, sum(salary) AS t, count(*) AS n FROM s GROUP BY 1)
SELECT emp_id, department, salary, CAST({half_up_sql("t", "n")} AS DOUBLE) AS dept_avg
FROM s JOIN a USING (department) WHERE salary * n > t
"""

SALARY_ABOVE_GLOBAL_AVG_SQL = f"""
WITH a AS (SELECT sum(salary) AS t, count(salary) AS n FROM staff)
SELECT emp_id, salary, CAST({half_up_sql("t", "n")} AS DOUBLE) AS avg_salary FROM staff, a WHERE salary * n > t
"""

LOWEST_PAID_PER_DEPARTMENT_SQL = f"""
WITH s AS (SELECT emp_id, {DEPT_KEY_SQL} AS department, salary FROM staff WHERE salary IS NOT NULL)
SELECT department, emp_id, salary FROM s
WHERE salary = (SELECT min(salary) FROM s s2 WHERE s2.department IS NOT DISTINCT FROM s.department)
"""

DEPARTMENTS_ABOVE_GLOBAL_AVG_SQL = f"""
WITH a AS (SELECT sum(salary) AS t, count(salary) AS n FROM staff),
d AS (SELECT {DEPT_KEY_SQL} AS department, sum(salary) AS ds, count(salary) AS dn FROM staff
      WHERE department IS NOT NULL AND salary IS NOT NULL GROUP BY 1)
SELECT department, CAST({half_up_sql("ds", "dn")} AS DOUBLE) AS avg_salary FROM d, a WHERE ds * n > t * dn
"""

SECOND_HIGHEST_DEPARTMENT_TOTAL_SQL = f"""
SELECT {DEPT_KEY_SQL} AS department, CAST(sum(salary) AS BIGINT) AS total_salary FROM staff
WHERE department IS NOT NULL GROUP BY 1 ORDER BY total_salary DESC NULLS LAST, department LIMIT 1 OFFSET 1
"""

TOP_EARNERS_ABOVE_DEPT_AVG_SQL = f"""
WITH s AS (SELECT emp_id, {DEPT_KEY_SQL} AS department, salary FROM staff
           WHERE department IS NOT NULL AND salary IS NOT NULL),
a AS (SELECT department, max(salary) AS m, sum(salary) AS t, count(*) AS n FROM s GROUP BY 1)
SELECT department, emp_id, salary, CAST({half_up_sql("t", "n")} AS DOUBLE) AS dept_avg
FROM s JOIN a USING (department) WHERE salary = m AND salary * n > t
"""

SALARY_RANKS_GLOBAL_SQL = """
SELECT emp_id, salary, CAST(row_number() OVER (ORDER BY salary DESC, emp_id) AS INTEGER) AS row_num,
       CAST(rank() OVER (ORDER BY salary DESC) AS INTEGER) AS salary_rank,
       CAST(dense_rank() OVER (ORDER BY salary DESC) AS INTEGER) AS salary_dense_rank
FROM staff WHERE salary IS NOT NULL
"""

SALARY_QUARTILE_TILES_SQL = """
SELECT emp_id, salary, CAST(ntile(4) OVER (ORDER BY salary DESC, emp_id) AS INTEGER) AS tile
FROM staff WHERE salary IS NOT NULL
"""

STAFF_NAME_PATTERN_MATCH_SQL = "SELECT emp_id, name FROM staff WHERE name ILIKE '%r%'"

STAFF_OUTSIDE_LOCATION_SQL = f"""
SELECT s.emp_id, s.name, d.dept_name, d.location FROM staff s JOIN departments d
ON {DEPT_KEY_SQL.replace('department', 's.department')} = {NAME_KEY_SQL.replace('dept_name', 'd.dept_name')}
WHERE d.location IS NOT NULL AND d.location <> 'Varnholt'
"""

STAFF_WITHOUT_DEPARTMENT_SQL = f"""
SELECT emp_id, name, department, CAST(NULL AS BIGINT) AS dept_id, CAST(NULL AS VARCHAR) AS location FROM staff
WHERE department IS NULL OR {DEPT_KEY_SQL} NOT IN (SELECT {NAME_KEY_SQL} FROM departments)
"""

DEPARTMENTS_WITHOUT_STAFF_SQL = f"""
SELECT dept_id, dept_name, location FROM departments
WHERE {NAME_KEY_SQL} NOT IN (SELECT {DEPT_KEY_SQL} FROM staff WHERE department IS NOT NULL)
"""

LOCATION_HEADCOUNT_SQL = f"""
SELECT d.location, count(s.emp_id) AS headcount FROM departments d LEFT JOIN staff s
ON {DEPT_KEY_SQL.replace('department', 's.department')} = {NAME_KEY_SQL.replace('dept_name', 'd.dept_name')}
GROUP BY 1
"""

DEPARTMENT_STAFF_COUNTERS_SQL = f"""
SELECT d.dept_id, d.dept_name, count(s.emp_id) AS staff,
       count(*) FILTER (WHERE s.salary >= 100000) AS high_earners,
       count(*) FILTER (WHERE s.hire_date < DATE '2020-01-01') AS veterans
FROM departments d LEFT JOIN staff s
ON {DEPT_KEY_SQL.replace('department', 's.department')} = {NAME_KEY_SQL.replace('dept_name', 'd.dept_name')}
GROUP BY 1, 2
"""

DEPARTMENT_SALES_RANKING_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
r AS (SELECT sales_rep_id AS emp_id, sum(revenue) AS rep_total FROM done
      WHERE sales_rep_id IS NOT NULL AND revenue IS NOT NULL GROUP BY 1),
j AS (SELECT {DEPT_KEY_SQL.replace('department', 's.department')} AS department, r.emp_id, r.rep_total
      FROM r JOIN staff s ON r.emp_id = s.emp_id)
SELECT department, emp_id, CAST(rep_total AS DOUBLE) AS rep_total,
       CAST(rank() OVER (PARTITION BY department ORDER BY rep_total DESC) AS INTEGER) AS rep_rank,
       CAST(sum(rep_total) OVER (PARTITION BY department ORDER BY rep_total DESC
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total,
       CAST(sum(rep_total) OVER (PARTITION BY department) AS DOUBLE) AS dept_total
FROM j
"""

STAFF_ABOVE_LOCATION_AVG_SQL = f"""
WITH m AS (
    SELECT avg(salary) AS mean FROM staff
    WHERE {DEPT_KEY_SQL} IN (SELECT {NAME_KEY_SQL} FROM departments WHERE location = 'Varnholt')
)
SELECT emp_id, name, salary, round(mean, 2) AS location_avg FROM staff, m WHERE salary > mean
"""

STAFF_OF_QUALIFYING_DEPARTMENTS_SQL = f"""
SELECT emp_id, name, {DEPT_KEY_SQL} AS department, salary, coalesce(sum(salary) OVER w > 100000, false) AS high_total,
       coalesce(min(salary) OVER w > 45000, false) AS high_minimum, count(*) OVER w > 1 AS several_staff
FROM staff WHERE department IS NOT NULL WINDOW w AS (PARTITION BY {DEPT_KEY_SQL})
QUALIFY high_total OR high_minimum OR several_staff
"""
