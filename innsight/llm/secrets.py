"""Secret scan: where credentials stand in a text, and who else holds the same ones.

Patterns find assignments, access keys and hex strings. Long random-looking
tokens are candidates as well; a credential in use belongs to one owner, while
an example from a manual is copied by many. So every candidate's hash is
counted over the whole corpus by distinct owner and repository: what only few
of both have counts as live, and live tokens add spans to what the patterns
find. A mirrored text adds no owners. Everything is built from native column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.shared import stored

#: Kinds in report order: pattern, group that holds the value, shortest length of it.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Long tokens with letters and digits, for the corpus-wide count.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,200}[0-9])(?=[0-9+/_-]{0,200}[A-Za-z])[A-Za-z0-9+/_-]{20,}"
#: Cheap looks for any of the above: a text without a name or a long run of token characters has none of them.
NAMED = r"(?i)password|passwd|secret|token|api_?key"
LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20}"
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def spans(text: Column, whole: Column, pattern: str, group: int, shortest: int, kind: int) -> Column:
    """Places of ``whole``, all matches of ``pattern``, in code points, ends exclusive, leftmost and without overlap.

    The pieces between the matches give their places; a text without matches is not split.
    """
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    zipped = F.arrays_zip(whole.alias("m"), value.alias("v"), F.slice(
        F.split(text, pattern, -1), F.lit(1), F.size(whole)).alias("gap"))
    placed = F.aggregate(
        zipped, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.length(x["m"])).alias("at"),
            F.concat(acc["found"], F.array(F.struct(
                (acc["at"] + F.length(x["gap"])).alias("start"), F.lit(kind).alias("kind"),
                (acc["at"] + F.length(x["gap"]) + F.length(x["m"])).alias("end"),
                x["v"].alias("value")))).alias("found")))["found"]
    return F.when(F.size(whole) > 0, F.filter(placed, lambda s: F.length(s["value"]) >= shortest)).otherwise(
        F.array().cast(SPAN))


def _listed(found: Column) -> Column:
    """``kind:start:end`` of every span, by start and kind, joined by commas."""
    kinds = F.array(*map(F.lit, [*PATTERNS, "live"]))
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
         repository_col: str = "doc_id", *, most_owners: int = 1, most_repositories: int = 20) -> DataFrame:
    """Per row of ``docs``: its id, found secrets, and which of them look live.

    Columns: ``n_assign``, ``n_access``, ``n_hex``; ``base`` and ``spans``, the
    places found by pattern and all places, as ``kind:start:end`` by start;
    ``n_live``, the values that at most ``most_owners`` owners and
    ``most_repositories`` repositories hold, and ``n_shared``, the others;
    ``repositories``, the largest number of repositories that hold one of the
    values. Exact copies of a text count for the owner of the smallest id only.
    Null and empty texts have no spans; a null owner or repository is one of
    its own. Every row of a repeated id is returned, with the live tokens of
    all of them.
    """
    text = F.col(text_col)
    looked = docs.select(
        F.col(id_col).alias("doc_id"), F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"),
        F.when(text.rlike(NAMED) | text.rlike(LONG), text).alias("text"))
    # Matches are columns of their own, as an expression used several times would search the text each time.
    patterns = [*PATTERNS.values(), (TOKEN, 0, 20)]
    matched = looked.select("*", *[F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(f"matches_{i}")
                                   for i, (pattern, _, _) in enumerate(patterns)])
    *base, tokens = [spans(F.col("text"), F.col(f"matches_{i}"), *pattern, i) for i, pattern in enumerate(patterns)]
    found = stored(matched.select("doc_id", "owner", "repository", F.xxhash64("text").alias("copy"),
                                  F.concat(*base).alias("base"), tokens.alias("tokens")))
    # Tokens inside what a pattern found say nothing new.
    fresh = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    candidates = found.select("doc_id", "owner", "repository", "copy", F.explode(F.concat("base", fresh)).alias("s")).select(
        "doc_id", "owner", "repository", "copy", "s", F.sha2(F.col("s.value"), 256).alias("hash"))
    owners = (candidates.groupBy("hash", "copy").agg(F.min(F.struct("doc_id", "owner")).alias("first"))
              .groupBy("hash", "first.owner").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("hash").agg(F.count(F.lit(1)).alias("owners")))
    copies = (candidates.select("hash", "repository").distinct().groupBy("hash")
              .agg(F.count(F.lit(1)).alias("repositories")))
    held = candidates.join(owners.join(copies, "hash"), "hash")
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    by_doc = held.groupBy("doc_id").agg(
        F.collect_set(F.when(live & (F.col("s.kind") == len(PATTERNS)), F.col("s"))).alias("added"),
        F.count_distinct(F.when(live, F.col("hash"))).alias("n_live"),
        F.count_distinct(F.when(~live, F.col("hash"))).alias("n_shared"),
        F.max("repositories").alias("repositories"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)]
    zero = F.lit(0).cast("long")
    return found.join(by_doc, "doc_id", "left").select(
        "doc_id", *counts, _listed(F.col("base")).alias("base"),
        _listed(F.concat("base", F.coalesce("added", F.array().cast(SPAN)))).alias("spans"),
        *[F.coalesce(c, zero).alias(c) for c in ("n_live", "n_shared", "repositories")])
