"""Secrets in texts, weighed by who else has them.

A credential that many owners' repositories share is an example that was
copied; one that a single owner has may well be live. All candidates are
hashed and counted by distinct repositories and owners over the whole
corpus. Only DataFrame functions are used.

A match's place is the length of everything before it: texts are split at
their matches, and the pieces' and matches' lengths are summed in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnflow.operators.joins import attach
from learnflow.session import materialize, run_dir

_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+"""
#: Prefixes that services give their keys.
_SERVICE = r"(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza|eyJ)[A-Za-z0-9_.-]{16,}+"
#: Patterns by kind, in order. The first three are always reported; a service key only while few owners have it.
KINDS = {"assign": _ASSIGNED + r"[A-Za-z0-9+/_.=-]++", "access": r"AKIA[A-Z0-9]{14,}+", "hex": r"[0-9a-f]{16,}+", "service": _SERVICE}
BASE = ("assign", "access", "hex")
#: Assigned values that are shorter are no secrets.
ASSIGNED_LENGTH = 12
#: A secret that this many owners have is a copied example.
EXAMPLE_OWNERS = 3


def _matches(text: str, kind: str) -> Column:
    """Each match of ``kind`` with the length of the text between it and the match before."""
    pattern = KINDS[kind]

    def with_gaps(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        return F.zip_with(found, gaps, lambda value, gap: F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), value.alias("value")))

    # The one-element array binds the matches to a name, so the text is searched once, and split only if it has any.
    bound = F.filter(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), lambda found: F.size(found) > 0)
    return F.flatten(F.transform(bound, with_gaps))


def secret_ownership(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """One row per row of ``docs`` with its secrets and how widely they are shared.

    ``doc_id``; ``n_assign``, ``n_access``, ``n_hex``; ``base_sha256`` of the
    spans of these kinds; ``spans``, all as ``kind:start:end`` joined by
    commas, by start and then kind; ``n_live`` and ``n_example``, how many of
    them fewer than ``EXAMPLE_OWNERS`` owners have, or more; ``most_owners``
    and ``most_repositories`` of any of them. Places count code points, the
    end is exclusive. NULL texts count as empty; a NULL owner or repository
    counts as one like any other. Extra columns are ignored, repeated rows
    each get their own row, and an empty table gives an empty result.
    """
    folder = run_dir(docs.sparkSession, "secrets")
    read = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        owner.alias("owner"), repository.alias("repository"), F.coalesce("text", F.lit("")).alias("text"),
    )
    found = F.concat(*[_matches("text", k) for k in KINDS])
    rows = materialize(read.select("row", "doc_id", "owner", "repository", found.alias("found")), f"{folder}/matches")
    each = rows.select("row", "owner", "repository", F.posexplode("found").alias("at", "match")).select("row", "owner", "repository", "at", "match.*")
    upto = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.length("value").cast("long")
    secret = F.when(F.col("kind") == "assign", F.regexp_replace("value", "^" + _ASSIGNED, "")).otherwise(F.col("value"))
    spans = (
        each.withColumn("end", F.sum(F.col("gap") + length).over(upto))
        .select("row", "owner", "repository", "kind", (F.col("end") - length).alias("start"), "end", secret.alias("secret"))
        .where((F.col("kind") != "assign") | (F.length("secret") >= ASSIGNED_LENGTH))
        .withColumn("secret", F.sha2("secret", 256))
    )
    spans = materialize(spans, f"{folder}/spans")
    by_repository = spans.groupBy("secret", "owner", "repository").agg(F.count("*").alias("rows"))
    by_owner = by_repository.groupBy("secret", "owner").agg(F.count("*").alias("repositories"), F.sum("rows").alias("rows"))
    shared = by_owner.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.sum("rows").alias("rows"))
    known = attach(spans.drop("owner", "repository"), materialize(shared, f"{folder}/owners"), ["secret"], "rows")
    told = known.where(F.col("kind").isin(*BASE) | (F.col("owners") < EXAMPLE_OWNERS))
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    span = F.struct("start", order.alias("order"), "kind", F.concat_ws(":", "kind", "start", "end").alias("span"))
    by_row = told.groupBy("row").agg(
        F.array_sort(F.collect_list(span)).alias("all"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE],
        F.count_if(F.col("owners") < EXAMPLE_OWNERS).alias("n_live"), F.count_if(F.col("owners") >= EXAMPLE_OWNERS).alias("n_example"),
        F.max("owners").alias("most_owners"), F.max("repositories").alias("most_repositories"),
    )
    base = F.filter("all", lambda s: s["kind"].isin(*BASE))
    joined = lambda spans: F.coalesce(F.array_join(F.transform(spans, lambda s: s["span"]), ","), F.lit(""))
    counts = [f"n_{k}" for k in BASE] + ["n_live", "n_example", "most_owners", "most_repositories"]
    return rows.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("all")).alias("spans")
    )
