"""Quality rules whose thresholds adapt to each language and source.

German words are longer than English ones, and a programming forum has more symbols than a newspaper, so no fixed cutoff
suits them all. The first pass builds a quantile sketch of each signal per language and source. Outlier thresholds
(Tukey fences) are set well outside the quartiles, and a second pass joins them to the documents. Unlike a percentile
cutoff, a fence rejects nothing from a clean source and is robust until 25% of a source has the same kind of defect.

Only built-in functions are used. The texts are not shuffled unless the fences table is too large to broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.llm import quantile_sketch
from faultlake.llm.columns import wrap_in_doc_struct, optimizer_barrier
from faultlake.llm.text_counts import text_counts
from faultlake.operators.joins import lookup_join
from faultlake.scratch import rewritten


@dataclass(frozen=True)
class Signal:
    """A ratio of two `text_counts` fields. `min_margin` separates fence and quartile when the IQR is near zero."""

    name: str
    numerator: str
    denominator: str
    min_margin: float
    two_sided: bool = False

    def of(self, counts: Column) -> Column:
        return F.try_divide(counts[self.numerator], counts[self.denominator])


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_margin=2.0, two_sided=True),
    Signal("symbols_per_word", "n_symbols", "n_words", min_margin=0.1),
    Signal("capital_share", "n_capitals", "word_chars", min_margin=0.2),
    Signal("repeated_line_share", "n_dup_lines", "n_lines", min_margin=0.3),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. The base rules, `min_words` and `max_repeat_percent`, apply to every document.

    Each fence is `fence_width` interquartile ranges (IQR) outside its quartile. A language and source group with fewer
    than `min_group_size` eligible documents falls back to language-level fences, or to corpus-level fences if the
    language is also too small.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    signals: tuple[Signal, ...] = SIGNALS
    fence_width: float = 3.0
    min_group_size: int = 50


_CORPUS_GROUP_KEY = "[]"


def _group_key(*keys: str) -> Column:
    """Build a null-safe group key by encoding the key columns as a JSON array."""
    return F.to_json(F.array(*(F.col(key).cast("string") for key in keys)))


def sketch_signals(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `signal` from documents with at least `min_words` words.

    Persist the sketches to refit without rereading old documents: `fit_fences` accepts a union of these tables.
    """
    counts_df = docs_df.select(
        "lang",
        "source",
        optimizer_barrier(text_counts("text", with_repeats=False)).alias("counts"),
    )
    signals = F.create_map(
        *(
            expr
            for s in rules.signals
            for expr in (F.lit(s.name), s.of(F.col("counts")))
        )
    )
    eligible_df = counts_df.filter(F.col("counts.n_words") >= rules.min_words)
    values_df = eligible_df.select(
        "lang", "source", F.explode(signals).alias("signal", "value")
    )
    return quantile_sketch.build_sketches(
        values_df, ["lang", "source", "signal"], "value"
    )


def fit_fences(
    sketches_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute `<signal>_low` and `<signal>_high` per language and source `group`, with the `scope` used to fit them.

    An additional row with group `[]` holds the corpus-level fences.
    """
    scopes = F.array(
        _group_key("lang", "source"), _group_key("lang"), F.lit(_CORPUS_GROUP_KEY)
    )
    scoped_df = rewritten(sketches_df).select(
        "*", F.posexplode(scopes).alias("breadth", "scope")
    )
    merged_df = quantile_sketch.merge(scoped_df, ["scope", "signal"])
    quartiles_df = quantile_sketch.estimate_quantiles(
        merged_df, ["scope", "signal"], {"lower": 0.25, "upper": 0.75}
    )

    bounds = {}
    for signal in rules.signals:
        q1, q3 = (
            F.max(F.when(F.col("signal") == signal.name, F.col(q)))
            for q in ("lower", "upper")
        )
        margin = F.greatest(rules.fence_width * (q3 - q1), F.lit(signal.min_margin))
        bounds[f"{signal.name}_low"] = q1 - margin if signal.two_sided else F.lit(0.0)
        bounds[f"{signal.name}_high"] = q3 + margin
    scope_fences_df = quartiles_df.groupBy("scope").agg(
        F.max("total").alias("total"), *(v.alias(k) for k, v in bounds.items())
    )
    is_corpus = F.col("scope") == _CORPUS_GROUP_KEY
    valid_fences_df = rewritten(
        scope_fences_df.filter((F.col("total") >= rules.min_group_size) | is_corpus)
    )

    candidate_scopes_df = scoped_df.select(
        _group_key("lang", "source").alias("group"), "breadth", "scope"
    ).distinct()
    group_fences_df = (
        lookup_join(
            candidate_scopes_df, valid_fences_df, ["scope"], "inner", spread_by="group"
        )
        .groupBy("group")
        .agg(F.min_by(F.struct("scope", *bounds), "breadth").alias("fences"))
        .select("group", "fences.*")
    )
    return rewritten(
        group_fences_df.union(
            valid_fences_df.filter(is_corpus).select(
                F.lit(_CORPUS_GROUP_KEY), "scope", *bounds
            )
        )
    )


def assess_quality(
    docs_df: DataFrame,
    rules: QualityRules = QualityRules(),
    fences: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `text_counts`, `base_failed`, `kept` and `outliers` (signals outside their fences).

    Fences are fitted on `docs_df` unless provided; unseen groups fall back to the corpus-level fences. Null or empty
    texts have no words and fail the base rules. A null language or source forms its own group. Fences are inclusive.
    Duplicate rows are counted and assessed individually, ids may be null, and other columns are ignored.
    """
    assessed_df = _apply_quality_rules(
        docs_df.select("doc_id", "text", "lang", "source"), rules, fences
    )
    return assessed_df.select("doc_id", "counts.*", "base_failed", "kept", "outliers")


def drop_low_quality(
    docs_df: DataFrame,
    rules: QualityRules = QualityRules(),
    fences: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns unchanged."""
    return _apply_quality_rules(docs_df, rules, fences).filter("kept").select("doc.*")


def _apply_quality_rules(
    docs_df: DataFrame, rules: QualityRules, fences: DataFrame | None
) -> DataFrame:
    if fences is None:
        fences = fit_fences(sketch_signals(docs_df, rules), rules)
    get_fence = _fence_or_fallback(fences)
    keyed_df = wrap_in_doc_struct(
        docs_df, "doc_id", _group_key("lang", "source").alias("group")
    )
    with_fences_df = lookup_join(keyed_df, fences, ["group"], spread_by="doc_id")

    counts = F.col("counts")
    is_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    outliers = [
        F.when(
            ~s.of(counts).between(
                get_fence(f"{s.name}_low"), get_fence(f"{s.name}_high")
            ),
            s.name,
        )
        for s in rules.signals
    ]
    return (
        with_fences_df.select(
            "*", optimizer_barrier(text_counts("doc.text")).alias("counts")
        )
        .withColumn(
            "base_failed", (counts["n_words"] < rules.min_words) | is_repetitive
        )
        .withColumn("outliers", F.array_compact(F.array(*outliers)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def _fence_or_fallback(fences: DataFrame) -> Callable[[str], Column]:
    corpus_fences = fences.filter(F.col("group") == _CORPUS_GROUP_KEY).first()
    return lambda name: F.coalesce(
        name, F.lit(corpus_fences[name] if corpus_fences else None)
    )
