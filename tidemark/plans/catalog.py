"""Jobs over catalog tables: SQL aggregates, positional overwrite, JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import documents as docs
from tidemark.operators.tables import overwrite_table_from_sql
from tidemark.session import work_dir
from tidemark.sources.tables import read_table

EMPLOYEE = "employee"

# Headcount, active staff and salary totals per department.
EMPLOYEE_BY_DEPARTMENT_SQL = """
SELECT dept, count(*) AS headcount, CAST(count_if(active) AS BIGINT) AS active_count,
       CAST(sum(salary) AS DECIMAL(22, 2)) AS total_salary, avg(CAST(salary AS DOUBLE)) AS avg_salary
FROM employee GROUP BY dept
"""


def register_employee(spark: SparkSession, tables_dir: str, name: str = EMPLOYEE) -> None:
    """Expose the employee table to SQL under its catalog name."""
    read_table(spark, tables_dir, EMPLOYEE).createOrReplaceTempView(name)


def employee_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL aggregate over the employee catalog table, per department."""
    register_employee(spark, tables_dir)
    return spark.sql(EMPLOYEE_BY_DEPARTMENT_SQL)


def employee_overwrite(spark: SparkSession, tables_dir: str, target_table: str, query: str = "select * from employee") -> DataFrame:
    """Overwrite an existing catalog table with a query over ``employee``; read it back.

    Columns are matched by position, as ``INSERT OVERWRITE`` does.
    """
    register_employee(spark, tables_dir)
    overwrite_table_from_sql(spark, query, target_table)
    return spark.table(target_table)


EMPLOYEE_OVERWRITE_FROM_SQL_SQL = "SELECT emp_id, full_name, dept, city, salary, hired_on, active FROM employee"


def employee_json_strings(employee: DataFrame) -> DataFrame:
    """One JSON object string per employee row: ``_id`` (as text), name, dept, city, salary."""
    return employee.select(
        F.to_json(
            F.struct(
                F.col("emp_id").cast("string").alias("_id"), "full_name", "dept", "city", "salary"
            )
        ).alias("json")
    )


EMPLOYEE_DOC_SCHEMA = "_id string, full_name string, dept string, city string, salary decimal(12,2)"


def json_strings_to_documents(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Render employee rows as JSON strings, parse them and save documents by ``_id``.

    Strings that do not parse, or parse without an ``_id``, are not stored.
    """
    out = table_path or work_dir(spark, "employee-documents")
    strings = employee_json_strings(read_table(spark, tables_dir, EMPLOYEE))
    parsed = strings.select(
        F.from_json("json", EMPLOYEE_DOC_SCHEMA, {"mode": "PERMISSIVE"}).alias("d")
    ).select("d.*")
    ordered = parsed.withColumn("_order", F.monotonically_increasing_id())
    docs.save_documents(ordered, out, order="_order")
    return spark.read.parquet(out).select("_id", "full_name", "dept", "city", "salary")


JSON_STRINGS_TO_DOCUMENTS_SQL = """
SELECT CAST(emp_id AS VARCHAR) AS _id, full_name, dept, city, salary FROM employee
"""
