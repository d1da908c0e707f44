"""Mixing sources to target weights: budgets flow down a domain, language and source tree.

A total budget of tokens is shared among the domains by weight, each domain's part among its
languages and each language's among its sources. A node never gets more than its documents hold
over the allowed number of epochs. What one source cannot use goes to its siblings first; only
when a whole branch is exhausted does the rest reach the branches beside it.

Each source then reads its documents in epochs of a seeded order: whole epochs while the budget
lasts, then the beginning of the next. That last cut is found from token sums over slices of the
order, so a source holding most of the data never passes through one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import written
from ledgerlake.sources.tables import parquet_scan, table_path

LEVELS = ("domain", "lang", "source")
# The bundled catalogue: sources not named here are web crawls.
DOMAINS = {
    "reference": [f"src{i}" for i in range(1, 6)],
    "forum": [f"src{i}" for i in range(6, 12)],
}
WEIGHTS = {
    "domain": {"web": 5.0, "reference": 3.0, "forum": 2.0},
    "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}
BUDGET_SHARE = 0.8
MAX_EPOCHS = 2
SEED = 17
# Documents of a source that the search for its last document orders at once, about.
SLICE_DOCUMENTS = 4096


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text at four UTF-8 bytes each, rounded up; none for null."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def source_domain(source: Column) -> Column:
    """The domain that the bundled catalogue gives a source."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(source.isin(sources), name).otherwise(domain)
    return domain


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """The weight given for a node's value, 1 where none is given."""
    given = weights.get(level)
    if not given:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in given.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.when(F.col(level).isNotNull(), table[F.col(level)]), F.lit(1.0))


def hierarchical_budgets(
    leaves: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float,
    max_epochs: int,
) -> DataFrame:
    """``budget`` for each leaf, given its ``tokens``, from the root of the tree downwards.

    Children fill up in order of tokens per unit of weight. ``level`` is the highest budget per
    unit of weight that leaves no more than the parent has: children below it are exhausted,
    the others share the rest by weight.
    """
    nodes = leaves.withColumn("parent_budget", F.sum("tokens").over(Window.partitionBy(F.lit(0))) * budget_share)
    for depth, level in enumerate(levels):
        above, here = list(levels[:depth]), list(levels[: depth + 1])
        children = nodes.groupBy(*here).agg(
            (F.sum("tokens") * float(max_epochs)).alias("capacity"), F.first("parent_budget").alias("parent_budget")
        )
        children = children.withColumn("weight", _weight(level, weights)).filter("weight > 0")
        fill = Window.partitionBy(*(above or [F.lit(0)])).orderBy(F.col("capacity") / F.col("weight"), *here)
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        before = F.sum("capacity").over(fill) - F.col("capacity")
        weight_left = F.sum("weight").over(siblings) - F.sum("weight").over(fill) + F.col("weight")
        shared = (
            children.withColumn("level", (F.col("parent_budget") - before) / weight_left)
            .withColumn("level", F.max("level").over(siblings))
            .select(*[F.col(c).alias(f"at_{c}") for c in here], F.least("capacity", F.col("weight") * F.col("level")).alias("budget"))
        )
        same = [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in here]
        nodes = nodes.drop("parent_budget").join(shared, same).drop(*[f"at_{c}" for c in here])
        nodes = nodes.withColumnRenamed("budget", "parent_budget")
    return nodes.withColumn("budget", F.floor("parent_budget")).drop("parent_budget")


def mix_sources(
    documents: DataFrame,
    tokens: Column | None = None,
    levels: Mapping[str, Column] | None = None,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    id_column: str = "doc_id",
) -> DataFrame:
    """The documents of the mix: the input's columns, then ``mix_epoch`` and ``mix_tokens``.

    ``levels`` names the tree's levels from the top with their columns, ``weights`` the weight of
    a level's values (1 where none is given, 0 leaves a branch out), ``budget_share`` the budget
    as a share of all tokens. A document appears once per epoch that reaches it; ``mix_tokens``
    is how many of its tokens count, fewer than it has only where a budget ends inside it.
    Input columns with those two names are replaced. Documents without tokens are left out. A null level is a node of its own. Rows that share an
    id share their place in the order and come or go together. An empty table gives none.
    """
    levels = levels or {"domain": source_domain(F.col("source")), "lang": F.col("lang"), "source": F.col("source")}
    names = [f"mix_{name}" for name in levels]
    weights = {f"mix_{name}": given for name, given in weights.items()}
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("mix_epoch", "mix_tokens")]
    sized = documents.select(
        F.struct(*kept).alias("row"),
        *[column.cast("string").alias(f"mix_{name}") for name, column in levels.items()],
        (estimated_tokens(F.col("text")) if tokens is None else tokens).alias("mix_size"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("mix_key"),
    ).filter("mix_size > 0")
    sized = sized.withColumn("mix_leaf", F.to_json(F.struct(*names)))

    slim = written(sized.select("mix_leaf", *names, "mix_key", "mix_size"), "mix-sizes")
    leaves = slim.groupBy("mix_leaf", *names).agg(F.sum("mix_size").alias("tokens"), F.count("*").alias("documents"))
    budgets = written(hierarchical_budgets(leaves, names, weights, budget_share, max_epochs), "mix-budgets")
    plan = written(
        budgets.select(
            "mix_leaf",
            F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("whole_epochs"),
            (F.col("budget") % F.col("tokens")).alias("rest"),
            F.ceil(F.col("documents") / SLICE_DOCUMENTS).alias("slices"),
        ),
        "mix-plan",
    )
    place = F.xxhash64("mix_key", "whole_epochs")
    slice_ = F.floor((place / F.lit(2.0**64) + 0.5) * F.col("slices"))
    placed = slim.join(plan.filter("rest > 0"), "mix_leaf").select(
        "mix_leaf", "rest", "mix_size", place.alias("place"), slice_.alias("slice")
    )
    up_to = Window.partitionBy("mix_leaf").orderBy("slice")
    slices = placed.groupBy("mix_leaf", "rest", "slice").agg(F.sum("mix_size").alias("held"))
    last_slice = (
        slices.withColumn("before", F.sum("held").over(up_to) - F.col("held"))
        .filter("before < rest and before + held >= rest")
        .select("mix_leaf", "slice", "before")
    )
    in_slice = Window.partitionBy("mix_leaf").orderBy("place")
    cuts = (
        placed.join(written(last_slice, "mix-slices"), ["mix_leaf", "slice"])
        .groupBy("mix_leaf", "rest", "before", "place")
        .agg(F.sum("mix_size").alias("held"))
        .withColumn("before", F.col("before") + F.sum("held").over(in_slice) - F.col("held"))
        .filter("before < rest and before + held >= rest")
        .select("mix_leaf", F.col("place").alias("cut"), (F.col("rest") - F.col("before")).alias("cut_tokens"))
    )
    plan = written(plan.join(cuts, "mix_leaf", "left").select("mix_leaf", "whole_epochs", "cut", "cut_tokens"), "mix-cuts")

    chosen = sized.join(plan, "mix_leaf").withColumn("place", place)
    epochs = F.col("whole_epochs") + F.when(F.col("place") <= F.col("cut"), 1).otherwise(0)
    at_cut = (F.col("place") == F.col("cut")) & (F.col("mix_epoch") == F.col("whole_epochs"))
    return (
        chosen.withColumn("mix_epoch", F.explode(F.slice(F.sequence(F.lit(0), F.lit(max_epochs)), F.lit(1), epochs)))
        .withColumn("mix_tokens", F.when(at_cut, F.least("mix_size", "cut_tokens")).otherwise(F.col("mix_size")))
        .select("row.*", "mix_epoch", "mix_tokens")
    )


def mix_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix of the whole ``documents`` table, by document and epoch."""
    documents = parquet_scan(spark, table_path(source_dir, "documents"))
    return mix_sources(documents).select("doc_id", "lang", "source", "mix_epoch", "mix_tokens")
