"""Personal data in texts: strict patterns first, then contexts learnt from what they found.

Mail addresses, IP addresses, card and phone numbers that pass their checks are the seeds. They and
all other strings with digits or an at sign are instances. The words around an instance together
with its rough form, such as a range of digit counts, are lexical patterns. Patterns are scored by
their instances and instances by their patterns, in turn; what stands where mostly known personal
data stands is then reported as such, too. Everything runs as DataFrame expressions.

Texts are searched in pieces, a row each, so that a text of any length takes time in proportion and
can be spread over tasks. They are cut only where no match can lie on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import small_side, stored, text_or_empty

KINDS = ("email", "ip", "card", "phone")

# Runs are read once, from their start or from the end of the last match (\G), and never given
# back, so that texts of a single endless word take linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Stands for each character of a seed while the rest of a text is searched for instances.
TAKEN = "\uE000"
# Neighbouring words of digits and punctuation, up to one that ends a phrase, or one other word
# with digits or an at sign. A label such as "tel:" may be written without a space behind it.
LABEL = rf"(?:(?![0-9A-Fa-f]*+(?::[0-9A-Fa-f]*+){{3}})[^\s0-9@:={TAKEN}]*+[:=])?+"
NUMBER = rf"[^\s\p{{L}}0-9@{TAKEN}]*+[0-9][^\s\p{{L}}@{TAKEN}]*+(?![^\s{TAKEN}])"
INSTANCE = rf"(?<![^\s{TAKEN}])(?:{LABEL}{NUMBER}(?:(?<=[0-9)/-])\x20{NUMBER})*+|[^\s0-9@{TAKEN}]*+[0-9@][^\s{TAKEN}]*+)"
CONTEXT = 40
# A piece ends behind the first white space after so many characters that neither a number nor a
# phrase of numbers goes on behind; a text without such a place is one piece.
PIECE = 2048
PIECES = rf"(?s).{{{PIECE}}}+.*?(?:[\t-\r]|(?<![0-9().\x20/-])\x20)|.+"
# What leads up to a piece or follows it, without the words around that have digits or an at sign.
LEAD, TRAIL = r"(?:^|\s)[^0-9@]*$", r"^[^0-9@]*(?:\s|$)"
SPANS = "array<struct<start:int,kind:int,end:int>>"
ROUNDS, SUPPORT, CONFIDENCE = 3, 5, 0.9


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Every second digit from the right counts twice, less nine above nine; the sum ends in 0."""
    digits = F.reverse(_digits(text))
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substr(digits, i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _ends(lengths: str) -> Column:
    """Running sums of a list of lengths.

    A list that grows in a fold is copied each time, so sums are gathered for 256 lengths at once."""
    def summed(at: Column, block: Column) -> Column:
        begun = F.struct(at.alias("at"), F.array().cast("array<int>").alias("ends"))
        return F.aggregate(block, begun, lambda a, n: F.struct((a["at"] + n).alias("at"), F.array_append(a["ends"], a["at"] + n).alias("ends")))

    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(256)), lambda i: F.slice(lengths, i, 256))
    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("blocks"))
    # The list of one element gives the sums of a block a name, so that they are made once.
    return F.aggregate(blocks, begun, lambda a, block: F.get(F.transform(F.array(summed(a["at"], block)), lambda done: F.struct(
        done["at"].alias("at"), F.array_append(a["blocks"], done["ends"]).alias("blocks"))), F.lit(0)), lambda a: F.flatten(a["blocks"]))


def _pieces(docs: DataFrame) -> DataFrame:
    """A row per piece of each text, at least one: its number, where it begins, its text, and what
    stands before and behind it. The other columns stay."""
    docs = docs.withColumn("_texts", F.regexp_extract_all("text", F.lit(PIECES), F.lit(0)))
    docs = docs.withColumn("_lengths", F.transform("_texts", F.length)).withColumn("_ends", _ends("_lengths"))
    pieces = F.transform(F.arrays_zip("_texts", "_ends"), lambda p, i: F.struct(
        i.alias("piece"), (p["_ends"] - F.length(p["_texts"])).alias("at"), p["_texts"].alias("text"),
        F.when(i > 0, F.regexp_extract(F.right(F.get("_texts", i - 1), F.lit(CONTEXT)), LEAD, 0)).otherwise("").alias("lead"),
        F.coalesce(F.regexp_extract(F.left(F.get("_texts", i + 1), F.lit(CONTEXT)), TRAIL, 0), F.lit("")).alias("trail")))
    none = F.array(F.struct(F.lit(0).alias("piece"), F.lit(0).alias("at"), F.lit("").alias("text"), F.lit("").alias("lead"), F.lit("").alias("trail")))
    kept = [c for c in docs.columns if c not in ("text", "_texts", "_lengths", "_ends")]
    return docs.select(*kept, F.explode(F.when(F.size("_texts") > 0, pieces).otherwise(none)).alias("p")).select(*kept, "p.*")


def _matched(pieces: DataFrame, name: str, pattern: str, possible: Column, text: str = "text") -> DataFrame:
    """Adds ``name``: start, end and value of each match, and up to 40 characters on either side.

    The strings between matches and the matches themselves alternate, so their lengths add up to
    the positions. Texts where no match is possible are not searched."""
    none = F.array().cast("array<string>")
    pieces = (pieces.withColumn("_possible", possible)
              .withColumn("_values", F.when(F.col("_possible"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none))
              .withColumn("_gaps", F.when(F.size("_values") > 0, F.split(text, pattern, -1)).otherwise(none))
              .withColumn("_lengths", F.transform("_values", lambda v, i: F.length(F.get("_gaps", i)) + F.length(v)))
              .withColumn("_ends", _ends("_lengths")))

    def before(i: Column) -> Column:
        gap = F.get("_gaps", i)
        return F.right(F.when(i == 0, F.concat("lead", gap)).otherwise(gap), F.lit(CONTEXT)).alias("before")

    def after(i: Column) -> Column:
        gap = F.get("_gaps", i + 1)
        return F.left(F.when(i == F.size("_values") - 1, F.concat(gap, "trail")).otherwise(gap), F.lit(CONTEXT)).alias("after")

    found = F.transform("_values", lambda v, i: F.struct(
        (F.get("_ends", i) - F.length(v)).alias("start"), F.get("_ends", i).alias("end"), v.alias("value"),
        before(i), after(i)))
    return pieces.withColumn(name, found).drop("_possible", "_values", "_gaps", "_lengths", "_ends")


def _valid_matches(kind: str, place: int) -> Column:
    return F.transform(F.filter(kind, lambda m: _valid(kind, m["value"])), lambda m: F.struct(
        m["start"].alias("start"), F.lit(place).alias("kind"), m["end"].alias("end"), m["value"].alias("value"),
        m["before"].alias("before"), m["after"].alias("after")))


def _without_seeds(text: str, spans: str) -> Column:
    """The text with every character of a span replaced, so that positions stay."""
    begun = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    done = F.aggregate(spans, begun, lambda a, s: F.struct(
        F.concat(a["out"], F.substr(F.col(text), a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0))),
                 F.repeat(F.lit(TAKEN), s["end"] - F.greatest(a["at"], s["start"]))).alias("out"),
        F.greatest(a["at"], s["end"]).alias("at")), lambda a: F.concat(a["out"], F.substr(F.col(text), a["at"] + 1)))
    return F.when(F.size(spans) > 0, done).otherwise(F.col(text))


def base_spans(pieces: DataFrame) -> DataFrame:
    """Adds ``base`` (start, kind, end of each valid match, in order), ``seeds`` (the same with
    their values and surroundings) and ``instances`` (what else has digits or an at sign), all
    counted from the start of their piece."""
    text = F.col("text")
    searches = {
        "email": (EMAIL, text.contains("@")),
        "ip": (IP, text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]")),
        "card": (CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}")),
        "phone": (PHONE, text.contains("+")),
    }
    for kind, (pattern, possible) in searches.items():
        pieces = _matched(pieces, kind, pattern, possible)
    matches = [_valid_matches(kind, place) for place, kind in enumerate(KINDS)]
    pieces = pieces.withColumn("seeds", F.array_sort(F.concat(*matches))).drop(*KINDS)
    pieces = pieces.withColumn("base", F.transform("seeds", lambda s: F.struct(s["start"], s["kind"], s["end"])))
    pieces = pieces.withColumn("_rest", _without_seeds("text", "base"))
    return _matched(pieces, "instances", INSTANCE, F.col("_rest").rlike("[0-9@]"), "_rest").drop("_rest")


def _form(core: Column) -> Column:
    """The rough form of an instance; null for those that are no kind of personal data, such as
    years and amounts."""
    digits = F.length(_digits(core))
    return (F.when(core.rlike("[^@]@[^@]"), "address")
            .when(core.rlike(r"^[0-9]++(?:\.[0-9]++){3}$|^[0-9A-Fa-f]*+(?::[0-9A-Fa-f]*+){3,7}$"), "parts")
            .when(core.rlike(r"\p{L}"), None)
            .when(digits.between(7, 15), "7-15 digits").when(digits.between(16, 19), "16-19 digits"))


def _contexts(before: Column, after: Column) -> Column:
    """The word before, the two words before, and the word after, as far as there are any."""
    two = F.regexp_extract(before, r"(\p{L}++[^\p{L}]++\p{L}++)[^\p{L}]*+$", 1)
    following = F.regexp_extract(after, r"^[^\p{L}]*+(\p{L}++)", 1)
    found = F.array(F.regexp_extract(before, r"(\p{L}++)[^\p{L}]*+$", 1), F.regexp_replace(two, r"[^\p{L}]++", " "),
                    F.when(following != "", F.concat(F.lit("_ "), following)).otherwise(""))
    return F.filter(F.transform(found, F.lower), lambda c: c != "")


def _occurrences(found: DataFrame) -> DataFrame:
    """Each instance without what is written around it, its form and contexts, and its kind if it is a seed."""
    # A seed that begins within the one before it, as a card number in a phone number, is left out.
    seeds = F.filter("seeds", lambda s, i: (i == 0) | (F.get("seeds", i - 1)["end"] <= s["start"]))
    seeds = (found.select("row", "piece", F.explode(seeds).alias("s"))
             .select("row", "piece", "s.start", "s.end", F.col("s.value").alias("core"), F.col("s.kind").alias("seed"), "s.before", "s.after"))
    lead = rf"^{LABEL}[^\p{{L}}0-9+(]*+"
    core = F.regexp_replace(F.regexp_replace("value", lead, ""), r"(?<=[\p{L}0-9)])[^\p{L}0-9)]++$", "")
    start = F.length("value") - F.length(F.regexp_replace("value", lead, ""))
    others = (found.select("row", "piece", F.explode("instances").alias("i")).select("row", "piece", "i.*")
              .withColumn("core", core).withColumn("lead", start)
              .select("row", "piece", (F.col("start") + F.col("lead")).alias("start"), (F.col("start") + F.col("lead") + F.length("core")).alias("end"),
                      "core", F.lit(None).cast("int").alias("seed"),
                      F.concat("before", F.left("value", F.col("lead"))).alias("before"), "after"))
    return (seeds.union(others).withColumn("form", _form(F.col("core"))).where("form is not null")
            .select("row", "piece", "start", "end", "core", "seed", "form", _contexts(F.col("before"), F.col("after")).alias("contexts")))


def _learnt(occurrences: DataFrame) -> DataFrame:
    """Patterns (context, form) that stand for one kind: context, form, kind, confidence.

    An instance that is no seed counts as much as the best of its patterns did in the round before.
    So what is still to be found speaks less and less against a pattern most of whose instances are
    known, while one with few known instances stays doubtful."""
    graph = stored(occurrences.select("core", "seed", "form", F.explode("contexts").alias("context"))
                   .groupBy("context", "form", "core").agg(F.max("seed").alias("seed")), "pattern-instances")
    known = graph.groupBy("core").agg(F.max("seed").alias("seed"))
    instances = known.select("core", F.col("seed").alias("kind"), F.col("seed").isNotNull().cast("double").alias("score"))
    for _ in range(ROUNDS):
        kinds = (graph.join(instances, "core").groupBy("context", "form", "kind")
                 .agg(F.sum("score").alias("score"), F.count("*").alias("n")))
        # One doubtful instance is added, so that rare patterns need more evidence.
        patterns = stored(kinds.groupBy("context", "form")
                          .agg(F.max(F.when(F.col("kind").isNotNull(), F.struct("score", "kind"))).alias("best"), F.sum("n").alias("n"))
                          .where("best is not null").select("context", "form", "best.kind", F.col("best.score").alias("support"),
                                                            (F.col("best.score") / (F.col("n") + 1)).alias("confidence")), "patterns")
        reached = (graph.where("seed is null").join(patterns, ["context", "form"])
                   .groupBy("core").agg(F.max(F.struct("confidence", "kind")).alias("best")))
        instances = (known.join(reached, "core", "left")
                     .select("core", F.coalesce("seed", "best.kind").alias("kind"),
                             F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("best.confidence", F.lit(0.0))).alias("score")))
    return (patterns.where((F.col("support") >= SUPPORT) & (F.col("confidence") >= CONFIDENCE))
            .select("context", "form", "kind", "confidence"))


def _located(docs: DataFrame) -> DataFrame:
    """``base`` and ``spans`` of each piece, counted from its start: row, piece, at, doc_id, text_hash, base, spans."""
    texts = (docs.select("doc_id", text_or_empty().alias("text")).withColumn("text_hash", F.xxhash64("text"))
             .withColumn("row", F.monotonically_increasing_id()))
    found = stored(base_spans(_pieces(texts)).drop("text", "lead", "trail"), "personal-data")
    occurrences = stored(_occurrences(found), "instances")
    more = (occurrences.where("seed is null").withColumn("context", F.explode("contexts"))
            .join(_learnt(occurrences), ["context", "form"])
            .groupBy("row", "piece", "start", "end").agg(F.max(F.struct("confidence", "kind"))["kind"].alias("kind"))
            .groupBy("row", "piece").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more")))
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(SPANS))))
    return found.join(more, ["row", "piece"], "left").select("row", "piece", "at", "doc_id", "text_hash", "base", spans.alias("spans"))


def located(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text (doc_id, text).

    Returns doc_id, text_hash, ``base`` (spans of the strict patterns) and ``spans`` (these and what
    their contexts led to), each a list of start, kind (its place in ``KINDS``) and end in code
    points, end exclusive, ordered by start and kind. Null texts are read as empty. Every input row gives
    a row, and rows that share a doc_id are kept apart."""
    def whole(spans: str) -> Column:
        moved = F.transform(spans, lambda s: F.struct((s["start"] + F.col("at")).alias("start"), s["kind"].alias("kind"), (s["end"] + F.col("at")).alias("end")))
        return F.array_sort(F.flatten(F.collect_list(moved))).alias(spans)

    return (_located(docs).groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"), whole("base"), whole("spans"))
            .drop("row"))


def n_spans(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_text(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first
    names the kind and the rest of the others goes with it."""
    names = F.array(*map(F.lit, KINDS))
    begun = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(spans, begun, lambda a, s: F.struct(
        F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(
            a["out"], F.substr(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), F.get(names, s["kind"]), F.lit("]"))).alias("out"),
        F.greatest(a["at"], s["end"]).alias("at")), lambda a: F.concat(a["out"], F.substr(text, a["at"] + 1)))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with personal data in their texts masked. A column
    ``n_chars`` follows the new text."""
    masks = (_located(docs).where(F.size("spans") > 0).groupBy("row", "doc_id", "text_hash")
             .agg(F.map_from_entries(F.collect_list(F.struct("piece", "spans"))).alias("spans")))
    masks = stored(masks.groupBy("doc_id", "text_hash").agg(F.any_value("spans").alias("spans")), "masks")
    # The documents' columns are kept in one, so that names of theirs cannot clash with the masks'.
    whole = docs.select(F.struct("*").alias("doc"))
    done = whole.join(small_side(masks, F.flatten(F.map_values("spans"))),
                      F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_hash")), "left")
    pieces = F.transform(F.regexp_extract_all("doc.text", F.lit(PIECES), F.lit(0)), lambda p, i: F.when(
        F.map_contains_key("spans", i), _masked(p, F.element_at("spans", i))).otherwise(p))
    text = F.when(F.col("spans").isNotNull(), F.array_join(pieces, "")).otherwise(F.col("doc.text"))
    done = done.select("doc", F.col("spans").isNotNull().alias("changed"), text.alias("masked"))
    new = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("changed"), F.length("masked").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("doc.n_chars"))
    return done.select([new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
