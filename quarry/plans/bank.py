"""Reports over bank contacts: balance statistics, job routing, shares, validation and binning.

All jobs read the raw ``bank_contacts`` table with its declared schema and count a
contact once however often it was delivered: copies share ``contact_id`` and are
identical, so one row per ``contact_id`` is kept (one shuffle on ``contact_id``,
after Catalyst has pruned the scan to the columns the job needs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.mapping import equal_width_bin, route
from quarry.functions.text import clean_category
from quarry.operators.aggregates import (
    filtered_count,
    frequency_index,
    group_extremes,
    group_summary,
    relative_frequency,
)
from quarry.operators.relational import dedupe_by_key, first_failure, split_valid
from quarry.session import job_dir
from quarry.sources.sinks import write_partitioned, write_report, write_text
from quarry.sources.tables import read_table

# Job routes: bucket number is the position in this list (0 to 11).
JOB_ROUTES = [
    "admin.", "unknown", "unemployed", "management", "housemaid", "entrepreneur",
    "student", "blue-collar", "self-employed", "retired", "technician", "services",
]

# Allowed values of the categorical columns of a clean contact.
DICTIONARY = {
    "job": JOB_ROUTES,
    "marital": ["married", "single", "divorced"],
    "education": ["unknown", "secondary", "primary", "tertiary"],
    "credit_default": ["yes", "no"],
    "housing": ["yes", "no"],
    "loan": ["yes", "no"],
    "contact": ["unknown", "telephone", "cellular"],
    "month": ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"],
    "poutcome": ["unknown", "other", "failure", "success"],
    "y": ["yes", "no"],
}

TEXT_COLUMNS = list(DICTIONARY)
CONTACT_COLUMNS = [
    "contact_id", "client_id", "age", "job", "marital", "education", "credit_default",
    "balance", "housing", "loan", "contact", "day", "month", "duration", "campaign",
    "pdays", "previous", "poutcome", "y", "recorded_at",
]
AGE_RANGE = (18, 100)


def contacts(
    spark: SparkSession, tables_dir: str, cols: list[str] | None = None, not_null: list[str] = ()
) -> DataFrame:
    """One row per contact_id, restricted to ``cols``; categorical columns cleaned.

    ``not_null`` drops rows with a NULL in those columns *before* the de-duplication
    shuffle: copies of a contact are identical, so this keeps the same contacts and
    moves fewer rows.  Cleaning never turns a value into NULL or back.
    """
    raw = read_table(spark, tables_dir, "bank_contacts")
    keep = ["contact_id"] + [c for c in (cols or CONTACT_COLUMNS) if c != "contact_id"]
    picked = raw.select(*keep)
    for c in not_null:
        picked = picked.where(F.col(c).isNotNull())
    return clean_text_columns(dedupe_by_key(picked, "contact_id"))


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Clean every categorical column present: trim, one pair of quotes off, lower-case."""
    return df.withColumns({c: clean_category(c) for c in TEXT_COLUMNS if c in df.columns})


# ----------------------------------------------------------------------------- statistics by age


def balance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum, minimum and truncated average balance per age (rows with NULL age or balance out)."""
    return balance_stats_of(contacts(spark, tables_dir, ["age", "balance"], not_null=["age", "balance"]))


def balance_stats_of(rows: DataFrame) -> DataFrame:
    """The balance statistics per age of contacts that are given once each."""
    stats = group_extremes(rows.where("age is not null and balance is not null"), "age", "balance")
    return stats.select(
        "age",
        F.col("max_balance").cast("int").alias("max_balance"),
        F.col("min_balance").cast("int").alias("min_balance"),
        F.col("avg_balance").cast("long").alias("avg_balance"),
    )


def balance_stats_by_age(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Balance statistics per age, written as a report folder ordered by age (replaced on rerun)."""
    path = out_dir or f"{job_dir(spark, 'balance_stats_by_age', tables_dir)}/report"
    write_report(balance_stats(spark, tables_dir), path, ["age"])
    return spark.read.parquet(path)


AGE_LINE = "Age = %d, Max Balance = %d, Min Balance = %d, Avg Balance = %d"


def balance_stats_text_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The age statistics as labelled text lines, written as a text folder ordered by age."""
    stats = balance_stats(spark, tables_dir)
    lines = stats.select(
        "age",
        F.format_string(AGE_LINE, "age", "max_balance", "min_balance", "avg_balance").alias("line"),
    )
    path = out_dir or f"{job_dir(spark, 'balance_stats_text_report', tables_dir)}/lines"
    write_text(lines, path, "line", order=["age"])
    # the written lines carry the age in their text; read it back from there
    text = spark.read.text(path)
    return text.select(
        F.regexp_extract("value", r"^Age = (-?\d+),", 1).cast("int").alias("age"),
        F.col("value").alias("line"),
    )


BALANCE_STATS_BY_AGE_SQL = """
with c as (select distinct on (contact_id) contact_id, age, balance from bank_contacts)
select age, cast(max(balance) as int) as max_balance, cast(min(balance) as int) as min_balance,
       cast(trunc(sum(balance::hugeint) / count(balance)) as bigint) as avg_balance
from c where age is not null and balance is not null group by age
"""

BALANCE_STATS_TEXT_REPORT_SQL = """
with c as (select distinct on (contact_id) contact_id, age, balance from bank_contacts),
s as (select age, max(balance) as mx, min(balance) as mn,
             cast(trunc(sum(balance::hugeint) / count(balance)) as bigint) as av
      from c where age is not null and balance is not null group by age)
select age, 'Age = ' || age || ', Max Balance = ' || mx || ', Min Balance = ' || mn
            || ', Avg Balance = ' || av as line
from s
"""

# ----------------------------------------------------------------------------- per job

_CLEAN_SQL = (
    "lower(regexp_replace(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), "
    "'^\"(.*)\"$', '\\1', 's'))"
)


def _clean_sql(c: str) -> str:
    return _CLEAN_SQL.format(c=c)


def balance_summary_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, maximum, minimum and exact mean balance per cleaned job (NULL job is its own group)."""
    df = contacts(spark, tables_dir, ["job", "balance"])
    s = group_summary(df, "job", "balance")
    return s.select(
        "job",
        F.col("n").alias("n_contacts"),
        F.col("max_balance").cast("int").alias("max_balance"),
        F.col("min_balance").cast("int").alias("min_balance"),
        F.col("mean_balance"),
    )


BALANCE_SUMMARY_BY_JOB_SQL = f"""
with c as (select distinct on (contact_id) contact_id, {_clean_sql('job')} as job, balance
           from bank_contacts)
select job, count(job) as n_contacts, cast(max(balance) as int) as max_balance,
       cast(min(balance) as int) as min_balance, avg(balance::double) as mean_balance
from c group by job
"""


def education_count_married_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts with a recorded education, for marital status married and single (0 rows shown)."""
    df = contacts(spark, tables_dir, ["marital", "education"])
    out = filtered_count(df, "marital", ["married", "single"], "education")
    return out.select("marital", F.col("n").cast("long").alias("n_education"))


EDUCATION_COUNT_MARRIED_SINGLE_SQL = f"""
with c as (select distinct on (contact_id) contact_id, {_clean_sql('marital')} as marital,
                  {_clean_sql('education')} as education from bank_contacts),
m as (select * from (values ('married'), ('single')) t(marital))
select m.marital, count(c.education) as n_education
from m left join c on c.marital = m.marital group by m.marital
"""


def job_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact once, with its cleaned job and its bucket 0..11 (unlisted or NULL job: 0)."""
    df = contacts(spark, tables_dir, ["job"])
    return df.select("contact_id", "job", route("job", JOB_ROUTES, default=0).cast("int").alias("bucket"))


def contacts_by_job_routing(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route contacts to twelve job buckets and write them partitioned by bucket.

    Each task writes the buckets it holds (no repartition on the bucket), so the
    catch-all bucket 0 does not become a single-task hot spot.
    """
    path = out_dir or f"{job_dir(spark, 'contacts_by_job_routing', tables_dir)}/contacts"
    write_partitioned(job_routes(spark, tables_dir), path, "bucket", sort_within=["contact_id"])
    return spark.read.schema("contact_id bigint, job string, bucket int").parquet(path).select(
        "contact_id", "job", "bucket"
    )


CONTACTS_BY_JOB_ROUTING_SQL = f"""
with c as (select distinct on (contact_id) contact_id, {_clean_sql('job')} as job from bank_contacts)
select contact_id, job,
       cast(coalesce(list_position(['admin.', 'unknown', 'unemployed', 'management', 'housemaid',
            'entrepreneur', 'student', 'blue-collar', 'self-employed', 'retired', 'technician',
            'services'], job) - 1, 0) as int) as bucket
from c
"""


def job_share_within_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cleaned job among contacts of the same age (NULL age or job left out)."""
    df = contacts(spark, tables_dir, ["age", "job"], not_null=["age", "job"])
    out = relative_frequency(df, "age", "job")
    return out.select("age", "job", "n", "age_total", "share")


JOB_SHARE_WITHIN_AGE_SQL = f"""
with c as (select distinct on (contact_id) contact_id, age, {_clean_sql('job')} as job
           from bank_contacts),
p as (select age, job, count(*) as n from c where age is not null and job is not null
      group by age, job)
select age, job, n, sum(n) over (partition by age)::bigint as age_total,
       n / sum(n) over (partition by age) as share
from p
"""

# ----------------------------------------------------------------------------- validation


def contact_checks() -> list:
    """Named validity checks of a cleaned contact, one per column; NULL values pass."""
    lo, hi = AGE_RANGE
    checks = [("age", F.col("age").isNull() | F.col("age").between(lo, hi))]
    for c, allowed in DICTIONARY.items():
        checks.append((c, F.col(c).isNull() | F.col(c).isin(allowed)))
    return checks


def validate_contacts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cleaned contacts into (valid, quarantined); a quarantined row names its failing column."""
    return split_valid(df, contact_checks(), reason="failed_column")


def bank_contacts_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and normalise raw contacts into a clean table of one row per contact_id.

    One write produces both parts: rows are flagged, then written partitioned by
    ``quarantined`` and sorted by ``contact_id`` within each file.  The data is already
    hash-partitioned on ``contact_id`` by the de-duplication, so the write adds no
    shuffle.  The clean table is the ``quarantined=false`` part; a rerun replaces both.
    """
    df = contacts(spark, tables_dir)
    flagged = df.withColumn("failed_column", first_failure(contact_checks())).withColumn(
        "quarantined", F.col("failed_column").isNotNull()
    )
    path = out_dir or f"{job_dir(spark, 'bank_contacts_clean', tables_dir)}/contacts"
    write_partitioned(flagged, path, "quarantined", sort_within=["contact_id"])
    # With its schema given, the table can be read even if no row is valid.
    return spark.read.schema(flagged.schema).parquet(path).where(~F.col("quarantined")).select(*CONTACT_COLUMNS)


def _in_list_sql(c: str, values: list[str]) -> str:
    quoted = ", ".join("'" + v + "'" for v in values)
    return f"({c} is null or {c} in ({quoted}))"


BANK_CONTACTS_CLEAN_SQL = (
    "with c as (select distinct on (contact_id) contact_id, client_id, age, "
    + ", ".join(
        f"{_clean_sql(c)} as {c}" if c in DICTIONARY else c
        for c in CONTACT_COLUMNS[2:]
        if c != "age"
    )
    + " from bank_contacts)\nselect "
    + ", ".join(CONTACT_COLUMNS)
    + " from c where (age is null or age between 18 and 100) and "
    + " and ".join(_in_list_sql(c, v) for c, v in DICTIONARY.items())
)

# ----------------------------------------------------------------------------- clients

# The client id that stands for all callers who were not identified.
UNIDENTIFIED_CLIENT = 51999999999


def client_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's attributes at the latest valid contact, number of contacts and any subscription.

    Unidentified callers, who may be a large share of all contacts, are left out before the
    contacts are grouped, as are contacts without a client.
    """
    valid = contacts(spark, tables_dir).where(first_failure(contact_checks()).isNull())
    known = valid.where(F.col("client_id") != UNIDENTIFIED_CLIENT)
    latest = F.max(F.struct("recorded_at", "contact_id", "age", "job", "marital", "education", "balance"))
    profiles = known.groupBy("client_id").agg(
        F.count("*").alias("n_contacts"), latest.alias("_last"), F.count_if(F.col("y") == "yes").alias("_n_yes")
    )
    return profiles.select(
        "client_id",
        "n_contacts",
        F.col("_last.contact_id").alias("last_contact_id"),
        F.col("_last.recorded_at").alias("last_recorded_at"),
        *[F.col(f"_last.{c}").alias(c) for c in ("age", "job", "marital", "education", "balance")],
        (F.col("_n_yes") > 0).alias("subscribed"),
    )


CLIENT_PROFILES_SQL = f"""
with v as ({BANK_CONTACTS_CLEAN_SQL}),
k as (select *, count(*) over (partition by client_id) as n_contacts,
             count(*) filter (y = 'yes') over (partition by client_id) as n_yes,
             row_number() over (partition by client_id
                                order by recorded_at desc nulls last, contact_id desc) as place
      from v where client_id <> {UNIDENTIFIED_CLIENT})
select client_id, n_contacts, contact_id as last_contact_id, recorded_at as last_recorded_at,
       age, job, marital, education, balance, n_yes > 0 as subscribed
from k where place = 1
"""


def call_month() -> Column:
    """First day of the month of a contact's call, NULL if its day and month form no date.

    The call took place on the latest such date that is not after the day of ``recorded_at``.
    """
    month = F.array_position(F.array(*map(F.lit, DICTIONARY["month"])), F.col("month")).cast("int")
    longest = F.element_at(F.array(*map(F.lit, [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31])), month)
    recorded = F.struct(F.month("recorded_at"), F.dayofmonth("recorded_at"))
    year = F.year("recorded_at") - (F.struct(month, F.col("day")) > recorded).cast("int")
    # 29 February takes the latest leap year.
    fourth = year - year % 4
    leap = F.when((fourth % 100 == 0) & (fourth % 400 != 0), fourth - 4).otherwise(fourth)
    in_year = F.when((month == 2) & (F.col("day") == 29), leap).otherwise(year)
    return F.when((month > 0) & F.col("day").between(1, longest), F.make_date(in_year, month, F.lit(1)))


def campaign_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid contacts, clients reached, subscriptions and their rate per month in which the calls took place."""
    valid = contacts(spark, tables_dir).where(first_failure(contact_checks()).isNull())
    client = F.nullif("client_id", F.lit(UNIDENTIFIED_CLIENT))
    subscribed = F.count_if(F.col("y") == "yes")
    # Distinct clients are first reduced per month and client, so no month is gathered in one task.
    return valid.withColumn("month", call_month()).where("month is not null").groupBy("month").agg(
        F.count("*").alias("n_contacts"),
        F.count_distinct(client).alias("n_clients"),
        subscribed.alias("n_subscribed"),
        F.try_divide(subscribed, F.count("y")).alias("subscription_rate"),
    )


CAMPAIGN_MONTHS_SQL = f"""
with v as ({BANK_CONTACTS_CLEAN_SQL}),
d as (select *, (select max(made) from (
                   select try_cast((year(recorded_at) - back)::varchar || '-' || month || '-' || day as date) as made
                   from (select unnest(range(9)) as back),
                        (select list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct',
                                               'nov', 'dec'], v.month) as month))
                 where made <= recorded_at::date) as called
      from v)
select date_trunc('month', called)::date as month, count(*) as n_contacts,
       count(distinct client_id) filter (client_id <> {UNIDENTIFIED_CLIENT}) as n_clients,
       count(*) filter (y = 'yes') as n_subscribed,
       count(*) filter (y = 'yes') / nullif(count(y), 0) as subscription_rate
from d where called is not null group by 1
"""

# ----------------------------------------------------------------------------- binning and indexing


def balance_equal_width_bins(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Each contact's balance in one of ``bins`` right-closed equal-width bins over the observed range.

    The range is one global aggregate (two numbers), cross-joined as a one-row side.
    """
    df = contacts(spark, tables_dir, ["balance"], not_null=["balance"])
    # Copies of a contact do not change the range, so it comes from the raw rows.
    raw = read_table(spark, tables_dir, "bank_contacts")
    rng = raw.agg(F.min("balance").alias("_lo"), F.max("balance").alias("_hi"))
    return df.crossJoin(F.broadcast(rng)).select(
        "contact_id", "balance", equal_width_bin("balance", F.col("_lo"), F.col("_hi"), bins).alias("bin")
    )


BALANCE_EQUAL_WIDTH_BINS_SQL = """
with c as (select distinct on (contact_id) contact_id, balance from bank_contacts
           where balance is not null),
r as (select min(balance) as lo, max(balance) as hi from c)
select contact_id, balance,
       cast(case when hi = lo then 0
            else greatest(0, least(9, ceil((balance::double - lo::double)
                                           / ((hi::double - lo::double) / 10.0)) - 1)) end as int) as bin
from c, r
"""


def category_frequency_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based frequency rank of each job, marital status and education value (most frequent 0)."""
    df = contacts(spark, tables_dir, ["job", "marital", "education"])
    return frequency_index(df, ["job", "marital", "education"])


CATEGORY_FREQUENCY_INDEX_SQL = f"""
with c as (select distinct on (contact_id) contact_id, {_clean_sql('job')} as job,
           {_clean_sql('marital')} as marital, {_clean_sql('education')} as education
           from bank_contacts),
u as (select 'job' as column_name, job as category from c where job is not null
      union all select 'marital', marital from c where marital is not null
      union all select 'education', education from c where education is not null),
n as (select column_name, category, count(*) as n from u group by all)
select column_name, category, n,
       cast(row_number() over (partition by column_name order by n desc, category) - 1 as int) as idx
from n
"""
