"""Personal data in texts: fixed formats, and identifiers learned from the words around them.

Addresses, IP numbers, payment cards and phone numbers are found by their format. These seeds show
which words introduce an identifier ("call", "mail to"). A graph links such contexts with the strings
that follow them; scores pass to and fro between both sides, and contexts that stay certain mark
further strings as personal data. Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")

#: The formats. A match starts where a run of its characters starts or where the last match ended,
#: and possessive groups never step back, so the time stays linear in the length of a text. What
#: stands before is only looked at behind a fitting character, as most characters fit no format.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?:(?<=\G[0-9])|(?<![0-9][0-9]))[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}
_MARK, _OTHER = "\x01", "\x02"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: From a word's first digit or @ to its end, and on over further such words of the line that only
#: spaces or signs part from it; `_whole_word` adds the start of the first word.
_CANDIDATE = (
    r"[0-9@][^\x20\x09-\x0D]*+"
    r"(?:(?:[\x20\x09]++[^\x20\x09-\x0D\p{L}0-9@]*+)++[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+)*+"
)
_WORD_START = r"[^\x20\x09-\x0D]*+$"
#: Characters before a match that are looked at for the start of its word and for its context.
_BEFORE = 80


def _pieces(text: Column, pattern: str, sign: str = "") -> Column:
    """Cut a text at the matches of a pattern: text before, match, text between, match, and so on.

    Null without a match. Every match holds `sign`, which is quicker to look for.
    """
    clean = F.when(text.contains(_MARK), F.translate(text, _MARK, _OTHER)).otherwise(text)
    return F.when(text.contains(sign) & clean.rlike(pattern), F.split(F.regexp_replace(clean, f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK, -1))


def _valid(kind: str, match: Column) -> Column:
    """Whether a string with the format of a kind can be one of it."""
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = F.regexp_replace(match, "[^0-9]", "")
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _spans(pieces: Column, kind: str) -> Column:
    """Place and text of each match; `before` has the end of the text before it.

    Earlier matches, with the starts of their words, stand in `before` as a single 0 each.
    """
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,match:string,before:string>>")

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        found = F.struct(state["at"].alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece.alias("match"), state["before"].alias("before"))
        return F.struct(
            end.alias("at"),
            (~state["inside"]).alias("inside"),
            F.when(state["inside"], F.concat(F.regexp_replace(state["before"], _WORD_START, ""), F.lit("0"))).otherwise(F.right(F.concat(state["before"], F.right(piece, F.lit(_BEFORE))), F.lit(_BEFORE))).alias("before"),
            F.when(state["inside"], F.concat(state["found"], F.array(found))).otherwise(state["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), empty.alias("found"))
    return F.coalesce(F.aggregate(pieces, start, step, lambda state: state["found"]), empty)


def _whole_word(span: Column) -> Column:
    """Extend a span to the start of its word; one that starts further off than `before` reaches has no context."""
    start = F.regexp_extract(span["before"], _WORD_START, 0)
    size = F.length(start)
    return F.struct(
        (span["start"] - size).alias("start"),
        span["end"].alias("end"),
        span["kind"].alias("kind"),
        F.concat(start, span["match"]).alias("match"),
        F.left(span["before"], F.length(span["before"]) - size).alias("before"),
    )


def find_formats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `seeds`, the spans with a fixed format, and `candidates`, all strings with a digit or @.
    Words that only spaces or signs part are one candidate.

    Spans count characters; ends are exclusive. Matches of one kind never overlap and are taken
    from the left; those that fail the kind's rules (range, length, check digit) are dropped.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({f"_{kind}": _pieces(whole, pattern, _SIGNS.get(kind, "")) for kind, pattern in FORMATS.items()} | {"_any": _pieces(whole, _CANDIDATE)})
    valid = lambda kind: lambda span: _valid(kind, span["match"])
    spans = [F.filter(_spans(F.col(f"_{kind}"), kind), valid(kind)) for kind in KINDS]
    order = {kind: k for k, kind in enumerate(KINDS)}

    def compare(a: Column, b: Column) -> Column:
        rank = lambda s: s["start"] * 4 + F.element_at(F.create_map(*[F.lit(x) for pair in order.items() for x in pair]), s["kind"])
        return (rank(a) - rank(b)).cast("int")

    return found.withColumns({"seeds": F.array_sort(F.concat(*spans), compare), "candidates": F.transform(_spans(F.col("_any"), "learned"), _whole_word)}).drop(*[f"_{k}" for k in KINDS], "_any")


def _overlaps(span: Column) -> Column:
    return F.exists("seeds", lambda s: (s["start"] < span["end"]) & (s["end"] > span["start"]))


def _outside_seeds(span: Column) -> Column:
    """The parts of a candidate, as whole words with a digit or @, that no seed touches."""
    empty = F.array().cast("array<struct<start:int,end:int>>")
    part = lambda start, end: F.when(start < end, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(empty)
    within = F.filter("seeds", lambda s: (s["start"] < span["end"]) & (s["end"] > span["start"]))
    step = lambda state, s: F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["parts"], part(state["at"], s["start"])).alias("parts"))
    parts = F.aggregate(within, F.struct(span["start"].alias("at"), empty.alias("parts")), step, lambda state: F.concat(state["parts"], part(state["at"], span["end"])))
    inner = lambda p: F.substring(span["match"], p["start"] - span["start"] + 1, p["end"] - p["start"])
    touching = lambda text: F.length(F.regexp_extract(text, r"^[^\x20\x09-\x0D]*+[\x20\x09-\x0D]*+", 0))

    def trim(p: Column) -> Column:
        start = p["start"] + F.when(p["start"] > span["start"], touching(inner(p))).otherwise(0)
        end = p["end"] - F.when(p["end"] < span["end"], touching(F.reverse(inner(p)))).otherwise(0)
        return F.struct(start.alias("start"), end.alias("end"), span["kind"].alias("kind"))

    whole = F.array(F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind")))
    return F.when(_overlaps(span), F.filter(F.transform(parts, trim), lambda p: (p["start"] < p["end"]) & inner(p).rlike("[0-9@]"))).otherwise(whole)


def _context(before: Column) -> Column:
    """The last two words before a string, in lower case without signs; null without two words."""
    words = F.regexp_extract(F.lower(before), r"(\p{L}+)[^\p{L}]+(\p{L}+)[^\p{L}\n]{0,3}$", 0)
    return F.nullif(F.trim(F.regexp_replace(words, r"[^\p{L}]+", " ")), F.lit(""))


def learn_contexts(found: DataFrame, rounds: int = 3, least_score: float = 0.9, least_seeds: int = 5) -> DataFrame:
    """Contexts that introduce personal data, with their `score`, from rows of `find_formats`.

    Context and string form an edge of a graph, counted over all texts before anything is joined.
    Strings that hold a seed have score 1. In each round a context gets the mean score of its
    strings, and any other string the mean score of its contexts. Contexts with at least
    `least_seeds` different seeds and a score of `least_score` are returned.
    """
    seeds = F.col("seeds")
    edge = found.select(seeds.alias("seeds"), F.explode("candidates").alias("c")).select(
        _context(F.col("c.before")).alias("context"),
        F.xxhash64("c.match").alias("string"),
        _overlaps(F.col("c")).cast("int").alias("seed"),
    )
    edges = staged(edge.where("context is not null").groupBy("context", "string").agg(F.max("seed").alias("seed"), F.count(F.lit(1)).alias("uses")), "contexts")
    strings = edges.groupBy("string").agg(F.max("seed").cast("double").alias("worth"), F.max("seed").alias("sure"))
    for _ in range(rounds):
        contexts = edges.join(strings, "string").groupBy("context").agg(F.avg("worth").alias("score"), F.sum("seed").alias("seeds"))
        strings = edges.join(contexts, "context").groupBy("string").agg(F.when(F.max("seed") == 1, 1.0).otherwise(F.avg("score")).alias("worth"))
    return contexts.where((F.col("score") >= least_score) & (F.col("seeds") >= least_seeds)).select("context", "score")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: the key, `seeds` and `spans`, both as arrays of (start, end, kind).

    `spans` has the seeds and, as kind `learned`, the further strings that learned contexts introduce.
    A null text counts as empty. Rows are told apart by key and text, so null and repeated keys
    are fine.
    """
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    found = staged(
        find_formats(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
        .select("key", F.xxhash64("text").alias("digest"), "seeds", "candidates"),
        "personal-data",
    )
    contexts = learn_contexts(found)
    new = (
        found.select("key", "digest", "seeds", F.explode("candidates").alias("c"))
        .select("key", "digest", _context(F.col("c.before")).alias("context"), _outside_seeds(F.col("c")).alias("parts"))
        .join(contexts, "context", "left_semi")
        .select("key", "digest", F.explode("parts").alias("part"))
        .groupBy("key", "digest")
        .agg(F.collect_set("part").alias("new"))
        .select(F.col("key").alias("_key"), F.col("digest").alias("_digest"), "new")
    )
    both = found.join(new, F.col("key").eqNullSafe(F.col("_key")) & (F.col("digest") == F.col("_digest")), "left")
    seeds = plain(F.col("seeds"))
    return both.select(
        F.col("key").alias(key), "digest", seeds.alias("seeds"), F.when(F.col("new").isNull(), seeds).otherwise(F.array_sort(F.concat(seeds, F.col("new")), lambda a, b: a["start"] - b["start"])).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        tag = F.when(span["start"] >= state["at"], F.concat(between, F.lit("<"), span["kind"], F.lit(">"))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(tag)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
