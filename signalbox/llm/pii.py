"""PII detection and redaction: generate candidate spans, then classify them with gradient-boosted trees.

The trees are compiled to SQL, so detection and redaction run as built-in row-level expressions, with no shuffle
and no Python on the executors.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.llm.columns import let, running, sanitize_text
from signalbox.llm.pii_candidates import KINDS, candidates
from signalbox.workspace import materialize_to_parquet

_CALIBRATION_FOLDS = 4
_MARGIN_DIGITS = 2
_TRAINING_PARTITIONS = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """Span classifier that accepts a span when its margin reaches the threshold for its kind.

    ``margin`` is a SQL expression over the ``features`` array.
    """

    margin: str
    thresholds: tuple[float, ...]


def fit(
    examples: DataFrame,
    max_examples: int = 200_000,
    n_trees: int = 12,
    max_depth: int = 7,
    false_negative_cost: float = 3.0,
) -> SpanModel:
    """Train on up to ``max_examples`` hash-sampled rows of ``text`` and ``spans`` (kind, start, end).

    A candidate is positive if it exactly matches an annotated span. The trees are trained on three quarters of the
    texts. The rest are held out to select the minimum-cost threshold for each kind, where a missed span costs
    ``false_negative_cost`` times as much as a false positive.
    """
    sample = (
        examples.select(sanitize_text().alias("text"), "spans")
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    candidate_rows = sample.repartition(_TRAINING_PARTITIONS).select(
        "text", "spans", F.inline(candidates(F.col("text")))
    )
    candidate_key = F.struct(F.get(F.lit(list(KINDS)), "kind"), "start", "end")
    is_match = F.coalesce(
        F.exists(
            "spans",
            lambda span: F.struct(span.kind, span.start, span.end) == candidate_key,
        ),
        F.lit(False),
    )
    is_held_out = (F.pmod(F.hash("text"), F.lit(_CALIBRATION_FOLDS)) == 0).alias(
        "held_out"
    )
    labelled = materialize_to_parquet(
        candidate_rows.select(
            "kind", "features", is_match.cast("int").alias("label"), is_held_out
        )
    )

    # Fixed partitioning and sort order make training reproducible across clusters.
    training_set = (
        labelled.filter(~F.col("held_out")).groupBy("features", "label").count()
    )
    training_set = training_set.repartitionById(
        _TRAINING_PARTITIONS, F.pmod(F.hash("features"), F.lit(_TRAINING_PARTITIONS))
    )
    training_set = training_set.sortWithinPartitions("features", "label").withColumn(
        "features", array_to_vector("features")
    )
    classifier = GBTClassifier(
        weightCol="count",
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        maxBins=64,
        seed=0,
    )
    gbt_model = classifier.fit(training_set)
    tree_exprs = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
        for tree in gbt_model.trees
    )
    margin = " + ".join(
        f"{weight}D * {tree_expr}"
        for weight, tree_expr in zip(gbt_model.treeWeights, tree_exprs)
    )
    return SpanModel(
        margin,
        _fit_thresholds(
            labelled.filter("held_out").withColumn("margin", F.expr(margin)),
            false_negative_cost,
        ),
    )


def detect_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``, the PII detected in each row's ``text``, sorted by start offset and then by ``KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the model's ``probability``, and a
    ``certain`` flag. The flag is set for well-formed email addresses, IPv4 addresses, card numbers with a valid check
    digit and international phone numbers. Spans marked ``certain`` are always kept. Others are kept if the model
    accepts them, unless a longer, ``certain`` or higher-probability span covers them. Null or empty text has no
    spans. Rows are processed independently.
    """
    margins = F.expr(f"transform(spans.features, features -> {model.margin})")
    thresholds = F.lit(list(model.thresholds))

    def add_sort_key(span: Column, margin: Column) -> Column:
        sort_key = F.struct(span.start, -span.end, ~span.certain, -margin)
        return _struct(
            order=sort_key,
            kind=span.kind,
            start=span.start,
            end=span.end,
            certain=span.certain,
            margin=margin,
        )

    def drop_covered_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span.certain | (span.end > max_ends[i])
            ),
        )

    def format_span(span: Column) -> Column:
        kind_name = F.get(F.lit(list(KINDS)), span.kind)
        probability = 1 / (1 + F.exp(-2 * span.margin))
        output_span = _struct(
            kind=kind_name,
            start=span.start,
            end=span.end,
            certain=span.certain,
            probability=probability,
        )
        return _struct(start=span.start, kind=span.kind, span=output_span)

    scored = F.zip_with("spans", margins, add_sort_key)
    accepted = F.filter(
        scored,
        lambda span: span.certain | (span.margin >= F.get(thresholds, span.kind)),
    )
    spans = F.sort_array(
        F.transform(let(F.sort_array(accepted), drop_covered_spans), format_span)
    ).span
    return documents.withColumn("spans", candidates(sanitize_text())).withColumn(
        "spans", spans
    )


def redact_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span found by :func:`detect_pii` in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans, including nulls, and
    all other columns are unchanged.
    """
    detected = detect_pii(documents.select("text", F.struct("*").alias("row")), model)
    redacted_text = F.when(
        F.size("spans") > 0, _mask_spans(sanitize_text(), F.col("spans"))
    ).otherwise(F.col("text"))
    return detected.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _running_max_end(spans: Column) -> Column:
    """Given spans sorted by start, return the maximum end offset before each span, followed by the overall maximum."""
    return F.array_prepend(running(spans.end, F.greatest), 0)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders.

    UTF-32 allows constant-time indexing by code point, whereas each string slice would scan the text from the start.
    """

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), placeholder),
            )

        suffix = slice_text(F.array_max(max_ends), (F.length(utf32) / 4).cast("int"))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_end(spans), lambda max_ends: build_masked_text(utf32, max_ends)
        ),
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of an MLlib decision tree's debug string to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{float(line.removeprefix('Predict:')):.6f}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(features[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"


def _fit_thresholds(scored: DataFrame, false_negative_cost: float) -> tuple[float, ...]:
    """Return the minimum-cost midpoint between adjacent margins for each kind, or 0 if it has too few candidates."""
    histogram = scored.groupBy(
        "kind", F.round("margin", _MARGIN_DIGITS).alias("margin")
    )
    cost_deltas = histogram.agg(
        F.sum(F.when(F.col("label") == 1, false_negative_cost).otherwise(-1)).alias(
            "step"
        )
    )
    margin_window = Window.partitionBy("kind").orderBy("margin")
    midpoint = (F.col("margin") + F.lead("margin").over(margin_window)) / 2
    threshold_costs = cost_deltas.select(
        "kind", midpoint.alias("cut"), F.sum("step").over(margin_window).alias("cost")
    )
    viable_thresholds = threshold_costs.filter(
        F.col("cut").isNotNull() & (F.col("cost") < 0)
    )
    best_thresholds = dict(
        viable_thresholds.groupBy("kind")
        .agg(F.min_by("cut", F.struct("cost", "cut")))
        .collect()
    )
    return tuple(best_thresholds.get(kind, 0.0) for kind in range(len(KINDS)))
