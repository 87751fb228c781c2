"""Finding and masking personal data, in SQL functions only.

E-mail addresses, IP addresses, card numbers and phone numbers have forms of their own and
are found by patterns. They then serve as seeds for identifiers of other forms: the two
words that stand before a seed are a context, and a context is trusted by the share of all
its occurrences in the corpus that are followed by a known identifier. Tokens with many
digits that follow trusted contexts become known identifiers themselves, by all contexts
they are seen in, and contexts are scored again, for a fixed number of rounds. Contexts
such as "of the" stand before everything and never gain trust.

Spans count characters (code points) from 0, ends exclusive. Spans of different kinds may
overlap; those of one kind don't.

Defined results: null and empty texts have no spans; a failing match (a card number with a
wrong check digit, say) is dropped and its text is not searched again for that kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeweave.llm.bit_filter import key_filter
from themeweave.llm.decontamination import let

#: Possessive forms, so that long runs of digits or letters take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9]++(?:[ ().-]++[0-9]++)*+",
}
#: What a text must hold for a pattern to be worth trying; every kept span holds it.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
CARD_HINT = r"[0-9](?:[ -]?[0-9]){15}"
IDENTIFIER = "identifier"
TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
MIN_DIGITS = 6
#: Different seeds that a context must precede, the trust that makes a token known, and
#: how often contexts and tokens are scored in turn.
MIN_SEEDS, MIN_TRUST, ROUNDS = 5, 0.8, 3
#: Only every so many words are looked at to find contexts that stand before too many
#: other words ever to make a value known; the rest are then counted in full.
STRIDE = 8
#: Characters before a span in which its context is looked for first. Only where they
#: don't hold two whole words is all the text before the span searched.
REACH = 48

_SPAN = "struct<kind: string, start: int, end: int, value: string>"


def places_of(text: Column, pattern: str, kind: str) -> Column:
    """Spans of all matches of ``pattern``: lengths of what lies between and inside them
    are added up from the start of the text."""
    between = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("out"))

    def add(done: Column, pair: Column) -> Column:
        first = done["at"] + F.char_length(pair["0"])
        end = first + F.char_length(pair["1"])
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), end.alias("end"), pair["1"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

    def add_up(found: Column) -> Column:
        pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("0"), found.alias("1"))
        return F.aggregate(pairs, start, add, lambda done: done["out"])

    return let(values, lambda found: F.when(F.size(found) > 0, add_up(found)).otherwise(start["out"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right is doubled."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?){3}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def well_formed_spans(text: Column) -> Column:
    """Spans of all kinds with a form of their own, by kind and then place."""
    none = F.array().cast(f"array<{_SPAN}>")
    found = []
    for kind, pattern in PATTERNS.items():
        hinted = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike(CARD_HINT)
        found.append(F.when(hinted, _kept(text, pattern, kind)).otherwise(none))
    return F.concat(*found)


def _kept(text: Column, pattern: str, kind: str) -> Column:
    return F.filter(places_of(text, pattern, kind), lambda s: _holds(kind, s["value"]))


def _long_tokens(text: Column, known: Column) -> Column:
    """Tokens with many digits that no known span touches."""
    tokens = F.when(text.rlike("[0-9]"), places_of(text, TOKEN, IDENTIFIER))
    return F.filter(
        F.coalesce(tokens, F.array().cast(f"array<{_SPAN}>")),
        lambda t: (F.length(_digits(t["value"])) >= MIN_DIGITS)
        & ~F.exists(known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])),
    )


def _context(text: Column, start: Column) -> Column:
    """The two words before a place, as a number."""

    def last_two(before: Column, edge: str) -> Column:
        return F.regexp_extract(F.lower(before), edge + r"(\S++\s++\S++)\s*+$", 1)

    near = F.when(start > REACH, last_two(F.substring(text, start + 1 - REACH, F.lit(REACH)), r"\s")).otherwise("")
    words = let(near, lambda found: F.when(found != "", found).otherwise(last_two(F.substring(text, F.lit(1), start), r"(?:^|\s)")))
    return let(words, lambda found: F.when(found != "", F.xxhash64(F.regexp_replace(found, r"\s+", " "))))


def _context_counts(documents: DataFrame, contexts: DataFrame, stride: int = 1) -> DataFrame:
    """How often each context stands in the corpus, whatever follows; with a ``stride``,
    how often it starts at every so many words of a text."""
    passes = key_filter(contexts, "context")
    words = F.array_remove(F.split(F.lower("text"), r"\s+"), "")
    pairs = let(
        words,
        lambda w: F.transform(
            F.when(F.size(w) > 2, F.sequence(F.lit(0), F.size(w) - 3, F.lit(stride))).otherwise(F.array().cast("array<int>")),
            lambda i: F.xxhash64(F.concat_ws(" ", F.get(w, i), F.get(w, i + 1))),
        ),
    )
    met = documents.select(F.explode(F.filter(pairs, passes)).alias("context"))
    return met.groupBy("context").agg(F.count(F.lit(1)).alias("total")).join(contexts, "context")


def _belief(trusts: Column) -> Column:
    """How surely a value is an identifier, given the trust in each of its contexts."""
    return 1 - F.exp(F.sum(F.log(F.greatest(F.lit(1e-9), 1 - trusts))))


def _promising_contexts(documents: DataFrame, graph: DataFrame) -> DataFrame:
    """The contexts of all values that can become known at all.

    Some places of a context are never more than all of them, so they limit the trust in
    it from above, and a value that falls short even with the limits is never learned.
    """
    spans = graph.groupBy("context").agg(F.sum("times").alias("spans"))
    some = _context_counts(documents, spans.select("context"), STRIDE)
    limits = spans.join(some, "context", "left").select("context", (F.col("spans") / F.coalesce("total", F.lit(1))).alias("limit"))
    within = graph.where("not seed").join(limits, "context")
    possible = within.groupBy("value").agg(_belief(F.col("limit")).alias("most")).where(F.col("most") >= MIN_TRUST - 1e-6)
    return within.join(possible, "value", "left_semi").select("context").distinct()


def _trusted_values(documents: DataFrame, seen: DataFrame) -> DataFrame:
    """Values without a form of their own that trusted contexts make known.

    ``seen`` has a row for each span: ``value``, ``context`` and whether it is a ``seed``.
    """
    graph = (
        seen.where("context is not null")
        .groupBy("context", "value")
        .agg(F.count(F.lit(1)).alias("times"), F.max("seed").alias("seed"))
        .checkpoint()
    )
    supported = graph.where("seed").groupBy("context").agg(F.count(F.lit(1)).alias("seeds")).where(F.col("seeds") >= MIN_SEEDS)
    # Only a context that also announces unknown values can teach any.
    supported = supported.select("context").join(graph.where("not seed"), "context", "left_semi")
    graph = graph.join(supported, "context", "left_semi").checkpoint()
    totals = _context_counts(documents, _promising_contexts(documents, graph).checkpoint())
    graph = graph.join(totals, "context").checkpoint()
    known = graph.withColumn("belief", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        trust = known.groupBy("context").agg((F.sum(F.col("times") * F.col("belief")) / F.max("total")).alias("trust"))
        belief = (
            graph.where("not seed")
            .join(trust, "context")
            .groupBy("value")
            .agg(_belief(F.col("trust")).alias("new"))
            .where(F.col("new") >= MIN_TRUST)
            .checkpoint()
        )
        known = graph.join(belief, "value", "left").withColumn(
            "belief", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("new", F.lit(0.0)))
        )
    return belief.select("value")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``(doc_id, base, more)`` per document: spans with a form of their own, and spans of
    identifiers learned from their contexts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = (
        documents.select("doc_id", text.alias("text"))
        .select("doc_id", "text", well_formed_spans(F.col("text")).alias("base"))
        .select("doc_id", "text", "base", _long_tokens(F.col("text"), F.col("base")).alias("tokens"))
        .select(
            "doc_id",
            "base",
            F.transform(
                F.concat("base", "tokens"), lambda s: F.struct(s.alias("span"), _context(F.col("text"), s["start"]).alias("context"))
            ).alias("seen"),
        )
        .checkpoint()
    )
    seen = found.select("doc_id", F.inline("seen")).select(
        "doc_id", "span", "span.value", "context", (F.col("span.kind") != IDENTIFIER).alias("seed")
    )
    learned = _trusted_values(documents.where("text is not null"), seen)
    more = seen.where("not seed").join(learned, "value", "left_semi").groupBy("doc_id").agg(F.sort_array(F.collect_list("span")).alias("more"))
    none = F.array().cast(f"array<{_SPAN}>")
    return found.select("doc_id", "base").join(more, "doc_id", "left").select("doc_id", "base", F.coalesce("more", none).alias("more"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the well-formed spans and the list of all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(documents).select(
        "doc_id",
        *[number(kind) for kind in PATTERNS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "more")).alias("spans"),
    )


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans take
    the name of the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(F.lit(0), span["start"] - done["at"]))
        name = F.when(span["start"] >= done["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], gap, name).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def rest(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, rest)).otherwise(text)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; other columns, whatever their
    names, stay as they are. A null text stays null."""
    more = find_personal_data(documents).where(F.size("more") > 0).select(F.col("doc_id").alias("id"), "more").checkpoint()
    touched = F.coalesce(key_filter(more, "id")(F.col("doc_id")), F.lit(False))
    # The row travels as one value, so that no column of it can clash with the spans.
    own = documents.select(
        F.struct("*").alias("row"), F.col("text").alias("text"), well_formed_spans(F.col("text")).alias("base"), touched.alias("touched")
    )
    plain = own.where("not touched").select("row", _masked(F.col("text"), F.col("base")).alias("masked"))
    every = F.concat("base", F.coalesce("more", F.array().cast(f"array<{_SPAN}>")))
    joined = own.where("touched").join(more, F.col("row.doc_id") == F.col("id"), "left")
    masked = plain.unionByName(joined.select("row", _masked(F.col("text"), every).alias("masked")))
    return masked.select(*[F.col("masked" if c == "text" else f"row.`{c}`").alias(c) for c in documents.columns])
