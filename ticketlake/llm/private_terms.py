"""Removal of personal data, and of the words that give it away.

E-mail addresses, phone, card and IP numbers are found by pattern.  A name beside a phone number can
reveal the number even where only the name is left, so the corpus itself tells which words do.  The
information a word gives about an item is their pointwise mutual information, log2 p(item | word) / p(item),
and the item alone holds -log2 p(item) bits.  Where a word leaves no more than `UNCERTAINTY_BITS` of them open,
it discloses the item.  Such a word is generalised to its first letters, if words that begin with them disclose
nothing together, and removed otherwise, in every text of the corpus.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.sinks.versioned import scratch_path

#: A word discloses an item if knowing the word leaves at most this many bits of the item open.
UNCERTAINTY_BITS = 1.0
#: Different texts that must show a word beside an item before their link counts as more than chance.
LEAST_TEXTS = 3
#: Characters before and after an item in which words count as standing beside it.
CONTEXT = 80
#: First letters that a generalised word keeps.
KEPT_LETTERS = 3

#: Matches begin where a run of their letters does, and never give back what they took, so that the time
#: stays in proportion to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A sign that every match of a kind holds, to pass over most texts quickly.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

SPACE = r"[\x20\t-\r]"
PUNCTUATION = ".,;:!?()[]{}<>\"'«»„“”‘’"
AROUND_WORDS = PUNCTUATION + " \t\n\v\f\r"
#: What is left of a word without the punctuation around it; numbers and parts of addresses are no words.
WORD = r"^\p{L}[\p{L}\p{M}\p{N}_]*$"

#: Running totals are built for so many numbers at a time.
NUMBERS_PER_BLOCK = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last of the digits is the check digit of the others."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    length = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"),
        "card": F.when(length.between(12, 19), passes_luhn(_digits(value))).otherwise(False),
        "phone": length.between(9, 15),
    }[kind]


def running_totals(numbers: Column) -> Column:
    """Each number of an array plus all before it.  Blocks keep the time from growing with the square."""

    def extend(done: Column, number: Column) -> Column:
        last = F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))
        return F.concat(done, F.array(last + number))

    none = F.array().cast("array<int>")
    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(NUMBERS_PER_BLOCK))
    blocks = F.transform(starts, lambda k: F.aggregate(F.slice(numbers, k, NUMBERS_PER_BLOCK), none, extend))
    before = F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: F.concat(
        done, F.array(F.element_at(done, -1) + F.element_at(block, -1))
    ))
    totals = F.flatten(F.zip_with(
        blocks, F.slice(before, 1, F.size(blocks)), lambda block, more: F.transform(block, lambda n: n + more)
    ))
    return F.when(F.size(numbers) > 0, totals).otherwise(none)


def _ends(found: Column, gaps: Column) -> Column:
    """Where matches end, given the text between them."""
    return running_totals(F.zip_with(
        found, F.slice(gaps, 1, F.size(found)), lambda match, gap: F.length(match) + F.length(gap)
    ))


def _match_items(texts: DataFrame) -> DataFrame:
    """`texts` with the matches of each kind (email, ...) and the text between them (email_gaps, ...).

    Later steps use these columns more than once, so Spark computes them before."""
    for kind, pattern in PATTERNS.items():
        matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        texts = texts.withColumn(kind, F.when(F.col("text").contains(SIGNS[kind]), matches).otherwise(F.array().cast("array<string>")))
    for kind, pattern in PATTERNS.items():
        texts = texts.withColumn(f"{kind}_gaps", F.when(F.size(kind) > 0, F.split("text", pattern, -1)))
    return texts


SPANS = "array<struct<kind: string, start: int, end: int>>"


def _spans(kind: str) -> Column:
    """The valid matches of a kind as kind, start and end, in characters."""
    found = F.when(F.size(kind) > 0, F.zip_with(kind, _ends(F.col(kind), F.col(f"{kind}_gaps")), lambda value, end: F.struct(
        F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), _valid(kind, value).alias("valid")
    )))
    valid = F.transform(F.filter(found, lambda s: s["valid"]), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return F.coalesce(valid, F.array().cast(SPANS))


def _words(text: Column) -> Column:
    """What stands between single white-space characters, in lower case and without punctuation."""
    return F.transform(F.split(F.lower(text), SPACE), lambda word: F.btrim(word, F.lit(PUNCTUATION)))


def _neighbours(kind: str) -> Column:
    """Each valid match of a kind with the words beside it."""

    def near(value: Column, gaps: Column) -> Column:
        # A word that the limit cuts through is left out.
        before = F.regexp_replace(F.right(gaps["before"], F.lit(CONTEXT)), r"^\S+", "")
        after = F.regexp_replace(F.left(gaps["after"], F.lit(CONTEXT)), r"\S+$", "")
        name = F.lower(value) if kind == "email" else value if kind == "ip" else _digits(value)
        return F.struct(
            F.concat(F.lit(kind + ":"), name).alias("item"), _valid(kind, value).alias("valid"),
            F.filter(_words(F.concat(before, F.lit(" "), after)), lambda word: word.rlike(WORD)).alias("words"),
        )

    gaps = F.col(f"{kind}_gaps")
    pairs = F.zip_with(
        F.slice(gaps, 1, F.size(kind)), F.slice(gaps, 2, F.size(kind)),
        lambda before, after: F.struct(before.alias("before"), after.alias("after")),
    )
    return F.when(F.size(kind) > 0, F.filter(F.zip_with(kind, pairs, near), lambda n: n["valid"]))


def disclosing_words(texts: DataFrame) -> DataFrame:
    """word and replacement, for the words of `texts` (text, digest) that disclose an item.

    The replacement is empty where the words with the same first letters disclose an item too."""
    spark, path = texts.sparkSession, scratch_path(texts.sparkSession, "disclosing-words")
    found = F.flatten(F.filter(F.array(*map(_neighbours, PATTERNS)), lambda kind: kind.isNotNull()))
    pairs = F.flatten(F.transform(found, lambda n: F.transform(
        n["words"], lambda word: F.struct(n["item"].alias("item"), word.alias("word"))
    )))
    with_items = _match_items(texts).where(" OR ".join(f"size({kind}) > 0" for kind in PATTERNS))
    beside = with_items.select("digest", F.explode(F.array_distinct(pairs)).alias("pair"))
    # Copies of one text prove nothing new, but count here as often as in the number of all texts.
    together = beside.groupBy("pair", "digest").agg(F.count("*").alias("n")).groupBy("pair.item", "pair.word").agg(
        F.sum("n").alias("beside"), F.count("*").alias("texts")
    )
    together.write.parquet(f"{path}/together")
    everywhere = texts.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word")
    everywhere.agg(F.count("*").alias("all")).write.parquet(f"{path}/everywhere")
    together, everywhere = (spark.read.parquet(f"{path}/{name}") for name in ("together", "everywhere"))

    def disclosing(word: Column) -> DataFrame:
        linked = together.groupBy("item", word.alias("form")).agg(
            F.sum("beside").alias("beside"), F.max("texts").alias("texts")
        ).where(F.col("texts") >= LEAST_TEXTS).groupBy("form").agg(F.max("beside").alias("beside"))
        mentions = everywhere.groupBy(word.alias("form")).agg(F.sum("all").alias("all"))
        return linked.join(mentions, "form").where(F.log2(F.col("all") / F.col("beside")) <= UNCERTAINTY_BITS)

    start = F.left("word", F.lit(KEPT_LETTERS))
    words = disclosing(F.col("word")).select(F.col("form").alias("word"))
    starts = disclosing(start).select(F.col("form").alias("start"), F.lit("").alias("nothing"))
    words = words.withColumn("start", start).join(starts, "start", "left")
    # Written, the words have a known size, by which Spark decides how to join them.
    words.select("word", F.coalesce("nothing", F.concat("start", F.lit("*"))).alias("replacement")).write.parquet(f"{path}/words")
    return spark.read.parquet(f"{path}/words")


def _without_terms() -> Column:
    """The text with its words at `hits` replaced."""
    words, hits = F.col("words"), F.col("hits")
    places = F.transform(hits, lambda hit: hit["place"])
    before = F.concat(F.array(F.lit(-1)), F.slice(places, 1, F.size(hits) - 1))

    def up_to(hit: Column, last: Column) -> Column:
        word = F.get(words, hit["place"])
        core = F.btrim(word, F.lit(AROUND_WORDS))
        kept = F.array_join(F.slice(words, last + 2, hit["place"] - last - 1), "")
        return F.concat(kept, F.replace(word, core, hit["replacement"]))

    rest = F.slice(words, F.element_at(places, -1) + 2, F.size(words))
    return F.concat(F.array_join(F.zip_with(hits, before, up_to), ""), F.array_join(rest, ""))


def _masked(kind: str) -> Column:
    """`clean` with the valid matches of a kind replaced by its name."""
    found, gaps = F.regexp_extract_all("clean", F.lit(PATTERNS[kind]), F.lit(0)), F.split("clean", PATTERNS[kind], -1)
    return F.array_join(F.zip_with(gaps, found, lambda gap, match: F.concat(
        gap, F.when(match.isNull(), "").when(_valid(kind, match), f"<{kind}>").otherwise(match)
    )), "")


def sanitise(docs: DataFrame) -> DataFrame:
    """Each row of `docs` (doc_id, text) as doc_id, spans (kind, start, end) and clean text.

    Spans count characters from 0, `end` excluded, and are in the order of start and kind: email, ip, card,
    phone and term, which stands for a disclosing word.  Kinds may overlap.  In the clean text, items are
    replaced by their kind in brackets, and terms by their general form or nothing.  Null texts are empty;
    copies and repeated rows are treated alike; further columns are ignored.  Texts of any length are searched
    whole.  An empty table gives an empty one."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    terms = disclosing_words(texts)
    places = texts.select("digest", F.posexplode(F.split("text", SPACE)).alias("place", "word"))
    hits = places.withColumn("word", F.lower(F.btrim("word", F.lit(PUNCTUATION)))).join(terms, "word")
    hits = hits.groupBy("digest").agg(F.array_sort(F.collect_set(F.struct("place", "replacement"))).alias("hits"))
    found = _match_items(texts.join(hits, "digest", "left"))
    # Each word with the white space after it, so that together they are the text.
    found = found.withColumn("words", F.when(F.col("hits").isNotNull(), F.split("text", f"(?<={SPACE})")))
    ends = running_totals(F.transform("words", F.length))
    found = found.withColumn("ends", F.when(F.col("hits").isNotNull(), ends))

    def span(hit: Column) -> Column:
        word = F.get("words", hit["place"])
        start = F.get("ends", hit["place"]) - F.length(F.ltrim(word, F.lit(AROUND_WORDS)))
        end = start + F.length(F.btrim(word, F.lit(AROUND_WORDS)))
        return F.struct(F.lit("term").alias("kind"), start.alias("start"), end.alias("end"))

    kinds = F.array(*map(F.lit, [*PATTERNS, "term"]))
    terms_found = F.coalesce(F.transform("hits", span), F.array().cast(SPANS))
    in_order = F.array_sort(F.transform(F.concat(*map(_spans, PATTERNS), terms_found), lambda s: F.struct(
        s["start"], F.array_position(kinds, s["kind"]), s["end"], s["kind"]
    )))
    spans = F.transform(in_order, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = found.withColumn("clean", F.when(F.col("hits").isNotNull(), _without_terms()).otherwise(F.col("text")))
    for kind in PATTERNS:
        found = found.withColumn("clean", F.when(F.size(kind) > 0, _masked(kind)).otherwise(F.col("clean")))
    return found.select("doc_id", spans.alias("spans"), "clean")
