"""What people searched for: misspelt brand searches, campaigns that bid against each other, and costly word sets."""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.operators.measures import round_whole
from leadscope.sources.tables import distinct_rows, read_source

BRAND_WORDS = ("ad360", "log360", "ela")
EDITS = 2
# Up to this many characters, a term is found by the ways to leave out one or two of them (495 at most); beyond, by thirds.
SHORT_TERM = 30
# Up to so many keys of brand searches are sent to every task; then the many keys of the other terms needn't move.
_BROADCAST_KEYS = 500_000


def normal_term(c: str = "search_term") -> Column:
    """A search term in lower case, with single spaces and none around it."""
    return F.trim(F.regexp_replace(F.lower(c), "[ \\t]+", " "))


def whole_inr(micros: Column) -> Column:
    return round_whole(micros.cast("decimal(38,0)") / F.lit(1_000_000).cast("decimal(10,0)"))


# ------------------------------------------------------------ misspelt brand searches


def _shortened(term: Column) -> Column:
    """Hashes of a term and of what is left of it without any one or two characters."""
    size = F.char_length(term)

    def without(first: Column, second: Column) -> Column:
        kept = F.substring(term, first + 1, second - first), F.substring(term, second + 2, size)
        return F.xxhash64(F.concat(F.left(term, first - 1), *kept))

    pairs = F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(F.sequence(i, size), lambda j: without(i, j)))
    return F.array_distinct(F.concat(F.array(F.xxhash64(term)), F.flatten(pairs)))


def _third(term: Column, size: Column, part: Column, shift: Column) -> Column:
    """Hash of a third of a term of ``size`` characters, read from ``shift`` characters further on."""
    begin, end = (F.floor(size * p / 3).cast("int") for p in (part, part + 1))
    return F.xxhash64(size, part, F.substring(term, F.greatest(begin + shift + 1, F.lit(1)), end - begin))


def _search_keys(term: Column, known: bool) -> Column:
    """Keys of which a term shares one at least with every term within two edits.

    Two edits leave one third of a long term whole, moved by two characters at most. ``known`` terms are looked
    up; the others look for terms that are up to two characters shorter or longer.
    """
    size, parts = F.char_length(term), F.array(F.lit(0), F.lit(1), F.lit(2))
    if known:
        thirds = F.transform(parts, lambda p: _third(term, size, p, F.lit(0)))
        return F.when(size <= SHORT_TERM, _shortened(term)).otherwise(thirds)
    around = F.array(*(F.lit(k) for k in range(-EDITS, EDITS + 1)))
    thirds = F.flatten(F.flatten(F.transform(around, lambda d: F.transform(parts, lambda p: F.transform(around, lambda s: _third(term, size + d, p, s))))))
    none = F.array().cast("array<bigint>")
    return F.array_distinct(
        F.concat(F.when(size <= SHORT_TERM + EDITS, _shortened(term)).otherwise(none), F.when(size > SHORT_TERM - EDITS, thirds).otherwise(none))
    )


def misspellings(terms: DataFrame, brand_words: tuple[str, ...] = BRAND_WORDS) -> DataFrame:
    """Terms within two edits of a brand search: ``term``, ``meant`` and ``edits``.

    ``terms`` has distinct terms and their ``clicks``. Only terms that share a key (see above) are compared, so the
    work follows the number of terms, not of pairs. Of several brand searches the closest counts, then the one with
    more clicks, then the first in character order. The other terms have far more keys: they are never gathered.
    """
    brand = F.arrays_overlap(F.split("term", " "), F.array(*map(F.lit, brand_words)))
    known = terms.where(brand).select(F.col("term").alias("meant"), F.col("clicks").alias("known_clicks"))
    known = known.withColumn("key", F.explode(_search_keys(F.col("meant"), known=True))).checkpoint()
    known = F.broadcast(known) if known.count() <= _BROADCAST_KEYS else known.hint("merge")
    others = terms.where(~brand).select("term").withColumn("key", F.explode(_search_keys(F.col("term"), known=False)))
    pairs = others.join(known, "key").select("term", "meant", "known_clicks").distinct()
    edits = F.levenshtein("term", "meant", EDITS)
    closest = F.min(F.struct("edits", (-F.col("known_clicks")).alias("fewer"), "meant")).alias("best")
    best = pairs.withColumn("edits", edits).where("edits >= 0").groupBy("term").agg(closest)
    return best.select("term", "best.meant", "best.edits")


def misspelt_brand_terms(spark: SparkSession, root: str, brand_words: tuple[str, ...] = BRAND_WORDS) -> DataFrame:
    """Searches that misspell a brand search, what was meant, and what they cost.

    They run in non-brand campaigns, where a click costs more; this is the list to move.
    """
    sums = (
        distinct_rows(read_source(spark, root, "search_terms"))
        .groupBy(normal_term().alias("term"))
        .agg(F.sum("metrics_clicks").alias("clicks"), F.sum("metrics_cost_micros").alias("micros"), F.sum("attributed_leads").alias("leads"))
        .where("term <> ''")
        .checkpoint()
    )
    return misspellings(sums, brand_words).join(sums.hint("merge"), "term").select(
        "term", "meant", "edits", "clicks", whole_inr(F.col("micros")).alias("spend_inr"), F.col("leads").cast("decimal(28,2)").alias("leads")
    )


# ------------------------------------------------------------ campaigns that bid against each other


def term_conflicts(costs: DataFrame) -> DataFrame:
    """Pairs of campaigns that pay for one term in one country and month, from rows campaign_id, country, term, ym, micros.

    The campaigns that meet on a term lie in one list, no longer than the list of the country's campaigns.
    """
    met = costs.groupBy("country", "term", "ym").agg(F.sort_array(F.collect_list(F.struct("campaign_id", "micros"))).alias("met"))
    later = F.transform(
        "met", lambda a, i: F.transform(F.slice("met", i + 2, F.size("met")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    )
    pairs = met.where(F.size("met") > 1).select("country", "term", F.explode(F.flatten(later)).alias("p"))
    by_term = pairs.groupBy("country", F.col("p.a.campaign_id").alias("campaign_a"), F.col("p.b.campaign_id").alias("campaign_b"), "term").agg(
        F.count("*").alias("conflicts"), F.sum("p.a.micros").alias("a"), F.sum("p.b.micros").alias("b")
    )
    return by_term.groupBy("campaign_a", "campaign_b", "country").agg(
        F.count("*").alias("terms"),
        F.sum("conflicts").alias("conflicts"),
        whole_inr(F.sum("a")).alias("spend_a_inr"),
        whole_inr(F.sum("b")).alias("spend_b_inr"),
    )


def campaign_term_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of campaigns of one country that pay for the same searches in the same month, with each one's spend on them."""
    costs = (
        distinct_rows(read_source(spark, root, "search_terms"))
        .groupBy("campaign_id", normal_term().alias("term"), F.date_format("segments_date", "yyyy-MM").alias("ym"))
        .agg(F.sum("metrics_cost_micros").alias("micros"))
        .where("term <> '' AND micros > 0")
    )
    countries = read_source(spark, root, "campaign_countries").select("campaign_id", "country")
    return term_conflicts(costs.join(countries, "campaign_id"))


# ------------------------------------------------------------ costly word sets


def closed_sets(rows: pd.DataFrame, word: int, least: int) -> list[tuple]:
    """Sets of ``word`` and more common words with a spend of ``least`` or more, each as large as its rows allow.

    ``rows`` has the more common words of each kind of row (``words``, ascending) and its sums. Each set grows only by
    words after the last one added, and is skipped where its rows share an earlier word, so none is found twice.
    """
    kinds = [(frozenset(w), *sums) for w, *sums in rows[["words", "n", "micros", "clicks", "leads"]].itertuples(index=False)]
    found = []

    def grow(own: list[tuple], after: int, held: frozenset) -> None:
        shared = frozenset.intersection(*(k[0] for k in own))
        if any(w <= after for w in shared - held):
            return
        found.append(([*sorted(shared), word], *(sum(k[c] for k in own) for c in range(1, 5))))
        spend: dict[int, int] = {}
        for kind in own:
            for w in kind[0] - shared:
                spend[w] = spend.get(w, 0) + kind[2]
        for w in sorted(w for w, total in spend.items() if w > after and total >= least):
            grow([k for k in own if w in k[0]], w, shared | {w})

    grow(kinds, -1, frozenset())
    return found


def word_sets(rows: DataFrame, share: float) -> DataFrame:
    """Sets of words whose rows hold at least ``share`` of all spend: ``words`` and the sums micros, clicks and leads.

    ``rows`` has an array ``words`` and those sums. Words are numbered from the costliest on. A set is searched among the
    rows of its least costly word, told by their costlier words only, which Spark sums up beforehand; so neither a word in
    a third of all rows nor a long term makes a large task. If a larger set has the same rows, only that one stays.
    """
    sums = [F.sum(c).alias(c) for c in ("n", "micros", "clicks", "leads")]
    kinds = rows.groupBy(F.array_sort(F.array_distinct("words")).alias("words")).agg(F.count("*").alias("n"), *sums[1:]).checkpoint()
    total = kinds.agg(F.sum("micros")).first()[0] or 0
    least = max(1, math.ceil(total * Fraction(str(share))))
    costly = kinds.select(F.explode("words").alias("word"), "micros").groupBy("word").agg(F.sum("micros").alias("spend")).where(F.col("spend") >= least)
    # At most (words per row) / share words are left, whatever the number of rows.
    names = [r["word"] for r in costly.orderBy(F.desc("spend"), "word").collect()]
    numbers = rows.sparkSession.createDataFrame(list(enumerate(names)), "number int, word string")
    kept = kinds.select("words", F.explode("words").alias("word"), "n", "micros", "clicks", "leads")
    kept = kept.join(F.broadcast(numbers), "word").groupBy("words").agg(
        F.array_sort(F.collect_list("number")).alias("held"), *(F.first(c).alias(c) for c in ("n", "micros", "clicks", "leads"))
    )
    led = kept.select(F.posexplode("held").alias("at", "word"), "held", "n", "micros", "clicks", "leads")
    led = led.groupBy("word", F.expr("slice(held, 1, at)").alias("words")).agg(*sums)

    def mine(own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(closed_sets(own, int(own["word"].iloc[0]), least), columns=["set", "n", "micros", "clicks", "leads"])

    led = led.withColumn("leads", (F.col("leads") * 100).cast("long"))
    found = led.groupBy("word").applyInPandas(mine, "set array<int>, n long, micros long, clicks long, leads long").checkpoint()
    alike = ["n", "micros", "clicks", "leads"]
    larger = found.select(F.col("set").alias("more"), *alike)
    inside = (F.size("more") > F.size("set")) & (F.size(F.array_except("set", "more")) == 0)
    whole = found.join(larger, [*(found[c] == larger[c] for c in alike), inside], "left_anti")
    spelt = whole.select(F.monotonically_increasing_id().alias("id"), "*").select("id", F.explode("set").alias("number"), *alike[1:])
    return spelt.join(F.broadcast(numbers), "number").groupBy("id", *alike[1:]).agg(F.array_sort(F.collect_list("word")).alias("words")).select(
        "words", "micros", "clicks", (F.col("leads") / F.lit(100).cast("decimal(3,0)")).cast("decimal(28,2)").alias("leads")
    )


def costly_word_sets(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Word combinations whose searches cost at least ``share`` of all spend, with the leads they bring.

    Combinations that cost much and bring few leads are candidates for negative keywords.
    """
    words = F.filter(F.split(F.lower("search_term"), "[ \\t]+"), lambda w: w != "")
    rows = distinct_rows(read_source(spark, root, "search_terms")).select(
        words.alias("words"), F.col("metrics_cost_micros").alias("micros"), F.col("metrics_clicks").alias("clicks"), F.col("attributed_leads").alias("leads")
    )
    return word_sets(rows.where(F.size("words") > 0), share).select(
        F.array_join("words", " ").alias("words"), "clicks", whole_inr(F.col("micros")).alias("spend_inr"), "leads"
    )


CAMPAIGN_TERM_CONFLICTS_SQL = """
WITH t AS (
  SELECT campaign_id, country, trim(regexp_replace(lower(search_term), '[ \t]+', ' ', 'g')) AS term,
    strftime(segments_date, '%Y-%m') AS ym, sum(metrics_cost_micros) AS micros
  FROM (SELECT DISTINCT * FROM search_terms) JOIN campaign_countries USING (campaign_id) GROUP BY 1, 2, 3, 4),
s AS (SELECT * FROM t WHERE term <> '' AND micros > 0)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.country, count(DISTINCT a.term) AS terms,
  count(*) AS conflicts, CAST(round(CAST(sum(a.micros) AS DECIMAL(38,6)) / 1000000) AS BIGINT) AS spend_a_inr,
  CAST(round(CAST(sum(b.micros) AS DECIMAL(38,6)) / 1000000) AS BIGINT) AS spend_b_inr
FROM s a JOIN s b ON a.country = b.country AND a.term = b.term AND a.ym = b.ym AND a.campaign_id < b.campaign_id
GROUP BY ALL
"""
REFERENCE_SQL = {"campaign_term_conflicts": CAMPAIGN_TERM_CONFLICTS_SQL}
