"""Pattern bootstrapping: learn context patterns from seed identifiers and use them to find more.

Patterns and instances form a bipartite graph, with an edge wherever an instance occurs in a
pattern. A pattern is trusted for a kind if enough of its instances are labeled with that kind. Its
other instances are then labeled too, and support further patterns in the next generation (Brin,
1998; Agichtein and Gravano, 2000). Three safeguards limit semantic drift:

- Only distinct instances are counted, so a footer duplicated a million times counts once.
- A pattern is scored by a lower confidence bound on its precision, corrected for the kind's prior.
- An instance's support is weighted by its confidence, so confidence decays with each generation.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.llm.frames import checkpoint
from earnlens.operators.lookup import Lookup

# Number of context words (before, after) an instance in each pattern template.
CONTEXT_TEMPLATES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
# Number of standard errors used for the lower bound on a pattern's precision.
WILSON_Z_SCORE = 2

_PLACEHOLDER = "_"


class BootstrapResult(NamedTuple):
    """Each labeled `instance` and each trusted `pattern`, with its `kind` and `confidence`.

    Instances also have the `generation` that found them (0 for seeds), and patterns have an
    `instances` count.
    """

    instances: DataFrame
    patterns: DataFrame


def explode_patterns(mentions: DataFrame) -> DataFrame:
    """Return one row per `pattern`, such as `call me at _`, built from `before` and `after`."""
    sides = ("before", "after")
    words = {
        side: F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0) for side in sides
    }

    def build_pattern(n_before: int, n_after: int) -> Column:
        prefix = F.slice("before", F.size("before") - n_before + 1, n_before)
        pattern = F.concat_ws(
            " ", prefix, F.lit(_PLACEHOLDER), F.slice("after", 1, n_after)
        )
        return F.when(
            (F.size("before") >= n_before) & (F.size("after") >= n_after), pattern
        )

    patterns = F.array_compact(
        F.array(*(build_pattern(*template) for template in CONTEXT_TEMPLATES))
    )
    return (
        mentions.withColumns(words)
        .withColumn("pattern", F.explode(patterns))
        .drop(*words)
    )


def bootstrap(
    occurrences: DataFrame, seeds: DataFrame, min_confidence: float
) -> BootstrapResult:
    """Propagate the `kind` labels of `seeds` through the graph until no new `instance` is reached.

    Each row of `occurrences` has an `instance` and a `pattern`. An instance inherits the kind and
    confidence of its highest-confidence pattern in the generation that first reaches it. Ties go to
    the kind that sorts last. The labeled set only grows, so the loop terminates.
    """
    edges = checkpoint(occurrences.select("instance", "pattern").distinct())
    seed_columns = (
        F.max("kind").alias("kind"),
        F.lit(1.0).alias("confidence"),
        F.lit(0).alias("generation"),
    )
    labeled = Lookup(seeds.groupBy("instance").agg(*seed_columns))
    prior = _seed_priors(edges, labeled)

    # Prune patterns that could not reach the threshold even if all their instances were seeds.
    instance_counts = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    candidates = instance_counts.filter(
        _wilson_lower_bound(F.col("instances"), F.col("instances")) >= min_confidence
    )
    edges = checkpoint(Lookup(candidates).join(edges, "pattern"))

    for generation in count(1):
        support = labeled.join(edges, "instance").groupBy(
            "pattern", "instances", "kind"
        )
        lower_bound = _wilson_lower_bound(
            F.sum(F.col("confidence").cast("decimal(18,9)")), F.col("instances")
        )
        scored = support.agg(
            F.try_divide(lower_bound - prior, 1 - prior).alias("confidence")
        )
        passing = scored.filter(F.col("confidence") >= min_confidence)
        trusted = Lookup(_select_most_confident(passing, "pattern", "instances"))

        matched = _select_most_confident(
            trusted.join(edges.drop("instances"), "pattern"), "instance"
        )
        new_instances = checkpoint(
            labeled.join(matched, "instance", "left_anti", hot_keys=False)
        )
        if new_instances.isEmpty():
            return BootstrapResult(labeled.table, trusted.table)
        labeled = Lookup(
            labeled.table.unionByName(
                new_instances.withColumn("generation", F.lit(generation))
            )
        )


def _seed_priors(edges: DataFrame, seeds: Lookup) -> Column:
    """Return the fraction of all instances that are seeds of the row's `kind`."""
    instances = seeds.join(
        edges.select("instance").distinct(), "instance", "left", hot_keys=False
    )
    counts = dict(instances.groupBy("kind").count().collect())
    total, kind = sum(counts.values()), F.col("kind")
    return F.coalesce(
        *(F.when(kind == name, n / total) for name, n in counts.items()), F.lit(0.0)
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the Wilson lower bound. `successes` may be an exact, order-independent decimal sum."""
    successes = successes.cast("double")
    z = WILSON_Z_SCORE
    margin = z * F.sqrt(successes * (trials - successes) / trials + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def _select_most_confident(df: DataFrame, *keys: str) -> DataFrame:
    best = df.groupBy(*keys).agg(F.max(F.struct("confidence", "kind")).alias("best"))
    return best.select(*keys, "best.kind", "best.confidence")
