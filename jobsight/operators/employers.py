"""Employers behind company names: spellings of one name, and employers that sectors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.config import stored
from jobsight.functions.text import standardise_company
from jobsight.operators.components import connected_components
from jobsight.schema import COMPANY, JOB_ID

#: Words that say how a company is registered, or join parts of its name.
LEGAL_WORDS = ("PTE", "LTD", "PRIVATE", "LIMITED", "LLP", "CO", "AND", "S")
#: Shorter cores match only when they are equal.
LEAST_FUZZY = 10


def company_core(name: Column) -> Column:
    """What tells a standardised company name from others: no legal words, dots or spaces."""
    plain = F.regexp_replace(F.translate(name, ".", " "), rf"\b({'|'.join(LEGAL_WORDS)})\b", "")
    return F.translate(plain, " ", "")


def core_links(cores: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``core`` values that one letter turns into each other.

    A core is compared only with those that are equal to it once one letter is left out: of
    either for a replaced letter, of the longer one for an added letter. At one place at most 26
    cores can agree in all the rest, so no group of candidates grows with the data.
    """
    letters = F.filter(F.sequence(F.lit(1), F.length("core")), lambda at: F.substr("core", at, F.lit(1)).rlike("[A-Z]"))
    without = F.transform(
        letters, lambda at: F.struct(at.alias("at"), F.concat(F.substr("core", F.lit(1), at - 1), F.substr("core", at + 1)).alias("rest"))
    )
    long = cores.where(F.length("core") >= LEAST_FUZZY)
    shortened = stored(long.select("core", F.inline(without)))
    replaced = shortened.groupBy("at", "rest").agg(F.array_sort(F.collect_list("core")).alias("cores")).where(F.size("cores") > 1)
    added = shortened.join(long.select(F.col("core").alias("rest")), "rest")
    return replaced.select(F.explode("cores").alias("a"), F.col("cores")[0].alias("b")).union(added.select("core", "rest"))


def company_variants(postings: DataFrame) -> DataFrame:
    """(company_std, n, employer, employer_n): every company name with its common employer name.

    Names belong together when their cores are equal or differ by one letter; chains count. The
    group's most frequent name stands for the employer, on a tie the first in order. A core without
    anything left matches nothing.
    """
    names = stored(
        postings.groupBy(standardise_company(F.col(COMPANY)).alias("company_std"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where("company_std <> ''")
        .withColumn("core", company_core(F.col("company_std")))
    )
    groups = connected_components(core_links(names.where("core <> ''").select("core").distinct()))
    # No core has a space, so a name that stands alone can't be taken for one.
    alone = F.concat(F.lit(" "), "company_std")
    own = F.when(F.col("core") == "", alone).otherwise(F.coalesce("root", "core"))
    grouped = names.join(groups, F.col("core") == F.col("node"), "left").select("company_std", "n", own.alias("own"))
    employers = grouped.groupBy("own").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "company_std")).alias("first"), F.sum("n").alias("employer_n")
    )
    return grouped.join(employers, "own").select("company_std", "n", F.col("first.company_std").alias("employer"), "employer_n")


def shared_employers(postings: DataFrame, links: DataFrame) -> DataFrame:
    """Employers active in both of two sectors, for every pair of sectors that share any.

    ``links`` ties job ids to sectors. Each employer's sectors are gathered once and paired up, so
    the work grows with the employers, not with pairs of them.
    """
    company = standardise_company(F.col(COMPANY)).alias("company")
    posted = postings.select(F.col(JOB_ID).alias("job_id"), company).where("company <> ''").distinct()
    active = posted.join(links.select("job_id", "sector").distinct(), "job_id").groupBy("company")
    sectors = stored(active.agg(F.array_sort(F.collect_set("sector")).alias("sectors")))
    sizes = sectors.select(F.explode("sectors").alias("sector")).groupBy("sector").count()
    later = lambda s, i: F.transform(F.slice("sectors", i + 2, F.size("sectors")), lambda other: F.struct(s.alias("sector_a"), other.alias("sector_b")))
    pairs = sectors.select(F.inline(F.flatten(F.transform("sectors", later)))).groupBy("sector_a", "sector_b").agg(F.count("*").alias("n_both"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("sector").alias(f"sector_{side}"), F.col("count").alias(f"n_{side}")), f"sector_{side}")
    return pairs.select("sector_a", "sector_b", "n_a", "n_b", "n_both", (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("overlap"))
