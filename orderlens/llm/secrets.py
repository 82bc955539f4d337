"""Secrets in texts: known patterns, and strings too random to be words."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}"
# Runs are maximal, so a shorter run cannot hide a longer match.
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

# Least entropy, in bits, of a window of 20 characters, by the characters of the whole string.
WINDOW = 20
CLASSES = (
    (r"^[0-9]+$", None),                # numbers are never secrets by themselves
    (r"^[A-Za-z/_=-]*[A-Z][a-z][A-Z][A-Za-z/_=-]*$", 3.7),  # letters whose case changes as in no name
    (r"^[A-Za-z/_=-]+$", 4.1),          # words, names and paths come close to random letters
    (r"^[0-9A-Fa-f]+$", 2.9),
    (r"^[0-9a-z_-]+$|^[0-9A-Z_-]+$", 3.5),
    (r"", 3.7),
)
# Whole strings that look random and are public: identifiers and integrity hashes.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(1|256|384|512)[-=]",
)
# What marks a random stretch as a placeholder, unless it is a word of its own beside the stretch,
# like a folder in a path.
PLACEHOLDER = r"(?i)example|placeholder|changeme|x{6}|0123456789|1234567890|abcdefgh"
OWN_WORD = r"(?<![A-Za-z0-9])[a-z]*(?i:example|placeholder|changeme)[a-z]*(?![A-Za-z0-9])"


def spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Where ``pattern`` matches, leftmost and without overlaps: an array of ``start``, ``end``
    (code points, end exclusive) and ``said``, the matched ``group``. Matches with a shorter
    group than ``least`` are found and then dropped. The texts between the matches give the
    positions. Null if there is no match."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("said"))

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["all"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), part["said"].alias("said"))
        return F.struct(end.alias("at"), F.when(F.length(part["said"]) >= least, F.array_append(state["found"], found))
                        .otherwise(state["found"]).alias("found"))

    none = F.array().cast("array<struct<start:int,end:int,said:string>>")
    return F.when(text.rlike(pattern), F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), place,
                                                   lambda state: state["found"]))


# Counts of a window's characters: one byte for each from "+" to "z", eight to a number.
COUNTERS = 10
# c * log2(c) for each count c that a window can have.
WEIGHTS = [0.0, *[c * math.log2(c) for c in range(1, WINDOW + 1)]]


def random_part(text: Column, least: Column) -> Column:
    """The stretch of a key string covered by windows whose entropy is at least ``least``:
    ``first`` and ``last`` window ends, null if there is none.

    The window slides by one character at a time. The entropy of a window with counts c is
    log2(w) - sum(c log2 c) / w; a step changes the counts of the character that enters and of
    the one that leaves, and the sum by their terms alone. So the work grows with the length."""
    weights = F.array(*[F.lit(w) for w in WEIGHTS])

    def bits(code: Column) -> Column:
        return code.bitwiseAND(7) * 8

    def count(counts: Column, code: Column) -> Column:
        held = F.call_function("shiftright", F.get(counts, F.shiftright(code, 3)), bits(code))
        return held.bitwiseAND(255).cast("int")

    def one(code: Column, place: Column) -> Column:
        return F.when(F.shiftright(code, 3) == place, F.call_function("shiftleft", F.lit(1).cast("long"), bits(code))).otherwise(F.lit(0))

    def slide(codes: Column, state: Column, at: Column) -> Column:
        enters, leaves = F.get(codes, at - 1), F.get(codes, at - 1 - WINDOW)
        more, less = count(state["counts"], enters), count(state["counts"], leaves)
        change = F.get(weights, more + 1) - F.get(weights, more) + F.coalesce(F.get(weights, less - 1) - F.get(weights, less), F.lit(0.0))
        moved = F.transform(state["counts"], lambda c, k: c + one(enters, k) - one(leaves, k))
        stays = F.coalesce(enters == leaves, F.lit(False))
        return F.struct(F.when(stays, state["counts"]).otherwise(moved).alias("counts"),
                        F.when(stays, state["total"]).otherwise(state["total"] + change).alias("total"), state["first"].alias("first"),
                        state["last"].alias("last"))

    def judged(state: Column, at: Column) -> Column:
        hit = (at >= WINDOW) & (F.lit(math.log2(WINDOW)) - state["total"] / WINDOW >= least)
        return F.struct(state["counts"].alias("counts"), state["total"].alias("total"),
                        F.when(hit & state["first"].isNull(), at).otherwise(state["first"]).alias("first"),
                        F.when(hit, at).otherwise(state["last"]).alias("last"))

    nothing = F.lit(None).cast("int")
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), COUNTERS).alias("counts"), F.lit(0.0).alias("total"),
                     nothing.alias("first"), nothing.alias("last"))
    # Arrays of one element bind a value to a name, so that it is computed once.
    return F.transform(F.array(F.transform(F.split(text, ""), lambda c: F.ascii(c) - ord("+"))), lambda codes: F.aggregate(
        F.sequence(F.lit(1), F.size(codes)), start,
        lambda state, at: F.transform(F.array(slide(codes, state, at)), lambda moved: judged(moved, at))[0],
        lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last"))))[0]


def _as_kind(found: Column, kind: int) -> Column:
    return F.transform(F.coalesce(found, F.array().cast("array<struct<start:int,end:int,said:string>>")),
                       lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _listed(found: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Secrets in every whole text, one result row per input row.

    Known patterns: values assigned to names like ``password`` or ``api_key`` (12 characters or
    more), cloud access keys, and long runs of hex digits. Besides, every other string of 20 or
    more key characters is searched by a sliding window for stretches whose Shannon entropy is
    too high for its class of characters, unless the string matches a pattern of ``allowed`` or
    the stretch holds a ``PLACEHOLDER``.

    Columns: the id, ``n_assign``, ``n_access``, ``n_hex``, ``known`` and ``found``: the spans of
    the known patterns and of all secrets, as arrays of ``start``, ``kind`` (position in
    ``KINDS``) and ``end``. A null or empty text has none; repeated rows are searched each; an
    empty table gives no rows."""
    text = F.col("_text")
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.select("_id", spans(text, ASSIGN, 2, 12).alias("_assign"), spans(text, ACCESS).alias("_access"),
                       spans(text, HEX).alias("_hex"),
                       spans(text, CANDIDATE).alias("_long"))
    rows = rows.withColumn("known", F.concat(*[_as_kind(F.col(c), k) for k, c in enumerate(("_assign", "_access", "_hex"))]))
    unknown = F.filter("_long", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
                       & ~reduce(lambda a, b: a | b, [s["said"].rlike(p) for p in allowed], F.lit(False)))
    rows = rows.withColumn("_long", F.when(F.size("_long") > 0, unknown))

    def judged(s: Column) -> Column:
        least = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES):
            least = F.when(s["said"].rlike(pattern), F.lit(bits).cast("double")).otherwise(least)
        return F.struct(s["start"].alias("start"), s["said"].alias("said"), least.alias("least"))

    def searched(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["said"].alias("said"),
                        F.when(s["least"].isNotNull(), random_part(s["said"], s["least"])).alias("part"))

    def placed(s: Column) -> Column:
        first, last = s["part"]["first"], s["part"]["last"]
        return F.struct((s["start"] + first - WINDOW).alias("start"), (s["start"] + last).alias("end"),
                        F.substr(s["said"], first - WINDOW + 1, last - first + WINDOW).alias("said"))

    rows = rows.withColumn("_random", F.when(F.size("_long") > 0, F.transform(F.transform(F.transform("_long", judged), searched), placed)))
    random = F.filter("_random", lambda s: s["start"].isNotNull() & ~F.regexp_replace(s["said"], OWN_WORD, "").rlike(PLACEHOLDER))
    return rows.select(F.col("_id").alias(id_col), *[F.greatest(F.size(F.coalesce(f"_{k}", F.array())), F.lit(0)).cast("long")
                                                     .alias(f"n_{k}") for k in KINDS[:3]],
                       "known", F.concat("known", _as_kind(random, 3)).alias("found"))


def secret_lists(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The spans as text, ``kind:start:end`` by start and kind: a digest of the known ones in
    ``base_sha256`` and all of them in ``spans``."""
    return found.select(id_col, "n_assign", "n_access", "n_hex", F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
