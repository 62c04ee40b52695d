"""Jobs over keyed person documents built from the write log ``person_writes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import documents as ops
from tidemark.session import work_dir
from tidemark.sources.tables import read_table

WRITES = "person_writes"

# Current documents: greatest write_seq per non-null _id.
_CURRENT = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY write_seq DESC) AS _rk
    FROM person_writes WHERE _id IS NOT NULL
  ) WHERE _rk = 1
)
"""


def writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person write log of a table folder."""
    return read_table(spark, tables_dir, WRITES)


def person_document_snapshot(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the current version of every person document and read the table back."""
    out = out_path or work_dir(spark, "person-snapshot")
    ops.save_documents(writes(spark, tables_dir), out, order="write_seq")
    return ops.load_documents(spark, out).select("_id", *ops.PERSON_FIELDS)


PERSON_DOCUMENT_SNAPSHOT_SQL = _CURRENT + """
SELECT _id, first_name, last_name, dob, interests, address, write_seq, written_at AT TIME ZONE 'UTC' AS written_at
FROM cur
"""

CITY = "Cedarmoor"


def person_documents_save_and_query(
    spark: SparkSession, tables_dir: str, city: str = CITY, table_path: str | None = None
) -> DataFrame:
    """Save person writes as a document table keyed by ``_id``, reload it, list one city."""
    out = table_path or work_dir(spark, "person-documents")
    ops.save_documents(writes(spark, tables_dir), out, order="write_seq", create=True)
    return ops.residents(ops.load_documents(spark, out), city)


PERSON_DOCUMENTS_SAVE_AND_QUERY_SQL = _CURRENT + """
SELECT _id, first_name, last_name FROM cur WHERE address.city = 'Cedarmoor'
"""


def document_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ten current person documents in ``_id`` order."""
    return ops.preview(ops.person_snapshot(writes(spark, tables_dir), ["first_name", "last_name", "address"]), n)


DOCUMENT_PREVIEW_SQL = _CURRENT + """
SELECT _id, first_name, last_name, address.city AS city FROM cur ORDER BY _id LIMIT 10
"""


def distinct_document_field_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct first names across current person documents."""
    return ops.distinct_values(ops.person_snapshot(writes(spark, tables_dir), ["first_name"]), "first_name")


DISTINCT_DOCUMENT_FIELD_VALUES_SQL = _CURRENT + "SELECT DISTINCT first_name FROM cur"


def person_interest_counts_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current people per normalised city and interest."""
    return ops.interest_counts(ops.person_snapshot(writes(spark, tables_dir), ["interests", "address"]))


PERSON_INTEREST_COUNTS_BY_CITY_SQL = _CURRENT + """
, i AS (SELECT DISTINCT _id, lower(regexp_replace(address.city, '^\\s+|\\s+$', '', 'g')) AS city,
               lower(regexp_replace(unnest(interests), '^\\s+|\\s+$', '', 'g')) AS interest FROM cur)
SELECT city, interest, count(*) AS people FROM i WHERE interest IS NOT NULL AND interest <> '' GROUP BY ALL
"""


def person_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions, first and last write and city changes per person document."""
    return ops.version_history(writes(spark, tables_dir))


PERSON_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (write_seq) * FROM person_writes WHERE _id IS NOT NULL),
p AS (SELECT *, lag(address.city) OVER (PARTITION BY _id ORDER BY write_seq) AS prev_city,
             row_number() OVER (PARTITION BY _id ORDER BY write_seq) AS rn FROM v)
SELECT _id, count(*) AS versions, arg_min(written_at, write_seq) AT TIME ZONE 'UTC' AS first_written,
       arg_max(written_at, write_seq) AT TIME ZONE 'UTC' AS last_written,
       count(*) FILTER (WHERE rn > 1 AND address.city IS DISTINCT FROM prev_city) AS city_changes
FROM p GROUP BY _id
"""


def person_document_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each person document with its period of validity, for lookups as of any time."""
    return ops.document_periods(writes(spark, tables_dir))


PERSON_DOCUMENT_PERIODS_SQL = """
WITH v AS (SELECT DISTINCT ON (write_seq) *, {'a': first_name, 'b': last_name, 'c': dob, 'd': interests, 'e': address} AS doc
           FROM person_writes WHERE _id IS NOT NULL),
p AS (SELECT *, lag(doc) OVER w AS before, row_number() OVER w AS n FROM v WINDOW w AS (PARTITION BY _id ORDER BY write_seq))
SELECT _id, write_seq, written_at AT TIME ZONE 'UTC' AS valid_from,
       lead(written_at) OVER (PARTITION BY _id ORDER BY write_seq) AT TIME ZONE 'UTC' AS valid_to,
       first_name, last_name, dob, interests, address
FROM p WHERE n = 1 OR doc IS DISTINCT FROM before
"""


def parse_unpadded_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth dates parsed from year-month-day text with optional padding, flagged."""
    return ops.birth_dates(writes(spark, tables_dir))


PARSE_UNPADDED_BIRTH_DATES_SQL = """
WITH w AS (SELECT DISTINCT ON (write_seq) write_seq, _id, dob FROM person_writes),
d AS (SELECT *, CASE WHEN regexp_full_match(dob, '\\d{4}-\\d{1,2}-\\d{1,2}')
                     THEN try_strptime(dob, '%Y-%m-%d')::DATE END AS birth_date FROM w)
SELECT write_seq, _id, dob, birth_date, birth_date IS NOT NULL AS valid FROM d
"""


def customer_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested person-shaped documents assembled from the customer and nation tables."""
    from tidemark.operators.documents import customer_documents as build

    return build(read_table(spark, tables_dir, "customer"), read_table(spark, tables_dir, "nation"))


CUSTOMER_DOCUMENTS_SQL = """
SELECT CAST(c_custkey AS VARCHAR) AS _id, c_name AS first_name,
       CASE WHEN c_mktsegment IS NOT NULL THEN [lower(c_mktsegment)] END AS interests,
       {'city': n_name, 'street': NULL::VARCHAR, 'Pin': CAST(c_nationkey AS INTEGER)} AS address, c_acctbal AS balance
FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey
"""
