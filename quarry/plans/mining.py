"""Frequent-itemset jobs over binned attribute lines and over bank contacts.

Attribute lines hold eleven comma-separated fields by position; each non-empty field
becomes the item ``name=value`` so that equal values of different columns stay
different items.  Bank contacts are turned into transactions after binning age and
balance into ten equal-width, right-closed bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.mapping import equal_width_bin
from quarry.operators.itemsets import (
    frequent_itemsets,
    item,
    parse_attribute_lines,
    son_candidates,
    son_itemsets,
    to_transactions,
)
from quarry.plans.bank import _clean_sql, contacts
from quarry.session import job_dir
from quarry.sources.tables import read_table

# Names of the attribute-line fields, by position.
ATTRIBUTE_NAMES = [
    "age_band", "job", "marital", "education", "credit_default", "balance_band",
    "housing", "loan", "contact", "poutcome", "y",
]
N_CHUNKS = 4


def attribute_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, items`` per line (identical lines stay separate).

    Lines without items stay in the frame with an empty array; the miners count
    only non-empty transactions, after the parsed lines are cached.
    """
    lines = read_table(spark, tables_dir, "attribute_lines")
    return parse_attribute_lines(lines, "line", ATTRIBUTE_NAMES, keep=["line_id"])


def _chunk(n_chunks: int = N_CHUNKS):
    return F.pmod(F.col("line_id"), F.lit(n_chunks))


def frequent_itemsets_son(
    spark: SparkSession,
    tables_dir: str,
    support: float = 0.4,
    first_pass_support: float = 0.3,
    n_chunks: int = N_CHUNKS,
    out_dir: str | None = None,
) -> DataFrame:
    """The two-pass itemset job: candidates per chunk above 0.3, then itemsets above 0.4 overall.

    Writes the first-pass candidates and the reported itemsets to two folders.
    """
    base = out_dir or job_dir(spark, "frequent_itemsets_son", tables_dir)
    tx = attribute_transactions(spark, tables_dir)
    out = son_itemsets(
        tx, _chunk(n_chunks), support, first_pass_support, candidates_to=f"{base}/candidates"
    )
    out.write.mode("overwrite").parquet(f"{base}/itemsets")
    return spark.read.parquet(f"{base}/itemsets")


def frequent_itemsets_low_support(spark: SparkSession, tables_dir: str, support: float = 0.1) -> DataFrame:
    """All attribute itemsets above 10% support: a deeper, single-pass mining run."""
    return frequent_itemsets(attribute_transactions(spark, tables_dir), support)


def attribute_association_rules(
    spark: SparkSession, tables_dir: str, support: float = 0.1, out_dir: str | None = None
) -> DataFrame:
    """If-then rules from the attribute itemsets above ``support``, with confidence and lift.

    Each item of an itemset is once the consequent of the others.  Every part of a frequent
    itemset is frequent too, so all counts come from the itemsets and no line is read again.
    """
    base = out_dir or job_dir(spark, "attribute_association_rules", tables_dir)
    frequent_itemsets_low_support(spark, tables_dir, support).write.mode("overwrite").parquet(f"{base}/itemsets")
    sets = spark.read.parquet(f"{base}/itemsets")
    rules = sets.where(F.size("itemset") > 1).withColumn("consequent", F.explode("itemset"))
    rules = rules.withColumn("antecedent", F.array_remove("itemset", F.col("consequent")))
    given = sets.select(F.col("itemset").alias("antecedent"), F.col("n").alias("_n_given"))
    single = sets.where(F.size("itemset") == 1)
    single = single.select(F.get("itemset", F.lit(0)).alias("consequent"), F.col("support").alias("_share"))
    confidence = F.col("n") / F.col("_n_given")
    return rules.join(given, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "n", "support", confidence.alias("confidence"), (confidence / F.col("_share")).alias("lift")
    )


def itemset_candidates_son(
    spark: SparkSession, tables_dir: str, support: float = 0.3, n_chunks: int = N_CHUNKS
) -> DataFrame:
    """SON first pass alone: itemsets above ``support`` within at least one chunk ``line_id mod 4``."""
    return son_candidates(attribute_transactions(spark, tables_dir), _chunk(n_chunks), support)


# Bank columns that give ``name=value`` items as they are.
BANK_ITEM_COLUMNS = [
    "job", "marital", "education", "credit_default", "housing", "loan", "contact", "poutcome", "y",
]


def bank_transactions(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """One transaction per contact: binned age and balance plus the cleaned categorical values."""
    df = contacts(spark, tables_dir, ["age", "balance"] + BANK_ITEM_COLUMNS)
    # Copies of a contact do not change the ranges, so they come from the raw rows.
    rng = read_table(spark, tables_dir, "bank_contacts").agg(
        F.min("age").alias("_alo"), F.max("age").alias("_ahi"),
        F.min("balance").alias("_blo"), F.max("balance").alias("_bhi"),
    )
    binned = df.crossJoin(F.broadcast(rng)).withColumns(
        {
            "age_bin": equal_width_bin("age", F.col("_alo"), F.col("_ahi"), bins).cast("string"),
            "balance_bin": equal_width_bin("balance", F.col("_blo"), F.col("_bhi"), bins).cast("string"),
        }
    )
    cols = ["age_bin", "balance_bin"] + BANK_ITEM_COLUMNS
    return binned.select("contact_id", to_transactions([item(c, F.col(c)) for c in cols]).alias("items"))


def bank_contact_itemsets(spark: SparkSession, tables_dir: str, support: float = 0.4) -> DataFrame:
    """Itemsets of bank contacts above ``support``; every contact counts in the total."""
    tx = bank_transactions(spark, tables_dir).persist()
    total = tx.count()
    return frequent_itemsets(tx, support, totals={None: total})


# ----------------------------------------------------------------------------- DuckDB statements


def _attribute_items_sql() -> str:
    fields = []
    for i, name in enumerate(ATTRIBUTE_NAMES, start=1):
        v = _clean_sql(f"parts[{i}]")
        fields.append(f"case when length({v}) > 0 then '{name}=' || {v} end")
    return (
        "tx as (select line_id, list_sort(list_distinct(list_filter(["
        + ", ".join(fields)
        + "], lambda x: x is not null))) as items "
        "from (select line_id, string_split(line, ',') as parts from attribute_lines)),\n"
        "t as (select * from tx where len(items) > 0)"
    )


_SUBSETS_SQL = (
    "s as (select line_id, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) as itemset "
    "from (select line_id, items, unnest(range(1, (1::bigint << len(items)))) as m from t))"
)


def _frequent_sql(support: float) -> str:
    return f"""
with {_attribute_items_sql()},
{_SUBSETS_SQL}
select itemset, count(*) as n, count(*) / (select count(*) from t) as support
from s group by itemset having count(*) > {support} * (select count(*) from t)
"""


FREQUENT_ITEMSETS_SON_SQL = _frequent_sql(0.4)
FREQUENT_ITEMSETS_LOW_SUPPORT_SQL = _frequent_sql(0.1)

ATTRIBUTE_ASSOCIATION_RULES_SQL = f"""
with f as materialized ({FREQUENT_ITEMSETS_LOW_SUPPORT_SQL}),
e as (select itemset, n, support, unnest(itemset) as consequent from f where len(itemset) > 1),
r as (select *, list_filter(itemset, lambda x: x <> consequent) as antecedent from e)
select r.antecedent, r.consequent, r.n, r.support, r.n / g.n as confidence, r.n / g.n / c.support as lift
from r join f g on g.itemset = r.antecedent join f c on c.itemset = [r.consequent]
"""

ITEMSET_CANDIDATES_SON_SQL = f"""
with {_attribute_items_sql()},
{_SUBSETS_SQL},
c as (select line_id % 4 as chunk, count(*) as total from t group by 1),
l as (select line_id % 4 as chunk, itemset, count(*) as n from s group by 1, 2)
select itemset, cast(count(*) as int) as n_chunks
from l join c using (chunk) where l.n > 0.3 * c.total group by itemset
"""


def _bank_items_sql() -> str:
    cols = ", ".join(f"{_clean_sql(c)} as {c}" for c in BANK_ITEM_COLUMNS)
    items = ", ".join(
        f"case when {c} is not null and length({c}) > 0 then '{c}=' || {c} end" for c in BANK_ITEM_COLUMNS
    )
    binx = (
        "case when {c} is null then null when hi_{c} = lo_{c} then 0 else cast(greatest(0, least(9, "
        "ceil(({c}::double - lo_{c}::double) / ((hi_{c}::double - lo_{c}::double) / 10.0)) - 1)) as int) end"
    )
    return f"""
c as (select distinct on (contact_id) contact_id, age, balance, {cols} from bank_contacts),
r as (select min(age) as lo_age, max(age) as hi_age, min(balance) as lo_balance,
             max(balance) as hi_balance from c),
b as (select c.*, {binx.format(c='age')} as age_bin, {binx.format(c='balance')} as balance_bin from c, r),
t as (select contact_id as line_id, list_sort(list_distinct(list_filter([
        case when age_bin is not null then 'age_bin=' || age_bin end,
        case when balance_bin is not null then 'balance_bin=' || balance_bin end,
        {items}], lambda x: x is not null))) as items from b)"""


BANK_CONTACT_ITEMSETS_SQL = f"""
with {_bank_items_sql()},
{_SUBSETS_SQL}
select itemset, count(*) as n, count(*) / (select count(*) from t) as support
from s group by itemset having count(*) > 0.4 * (select count(*) from t)
"""
