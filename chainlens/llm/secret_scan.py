"""Find passwords, keys and tokens in texts, by their form and by how random they look."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.markov import fit_ratio, grams

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings judged by their characters, if as long as the shortest value assigned. A name and the value after its = are two; base64 ends in up to two =.
CANDIDATE = r"[A-Za-z0-9+/_-]{6,}+(?:={1,2}+(?![A-Za-z0-9+/_=-]))?"
#: Strings whose characters stand for ordinary ones, if shorter than ``ORDINARY_END``, as few keys are.
ORDINARY = r"[A-Za-z0-9+/_-]{6,}"
ORDINARY_END = 20
LEAST_ASSIGNED = 6

#: Kinds in the order in which spans that start at one place are listed.
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
MASK = "[SECRET]"

#: Characters of each kind of random string: hexadecimal, small letters, letters, those with digits, and two forms of base64.
_RANDOM = [
    "0123456789abcdef", ALPHABET[:26], ALPHABET[:52], ALPHABET[:26] + ALPHABET[52:62], ALPHABET[26:62], ALPHABET[:62],
    ALPHABET[:64], ALPHABET[:62] + "_-",
]
_SAMPLES = 3000  # made-up strings of each kind
_DOUBT = 0.1  # share of characters in ordinary strings that the words of the texts do not foretell

_SPANS = "array<struct<start: int, kind: int, end: int, text: string>>"


def _spans(text: Column, pattern: str, found: Column, kind: int, wanted: Callable[[Column], Column] = lambda text: F.lit(True)) -> Column:
    """Where each wanted match stands, from the lengths of the matches and of the text between them."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["between"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["found"].alias("text"))
        spans = F.when(wanted(part["found"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    parts = F.arrays_zip(found.alias("found"), between.alias("between"))
    return F.when(F.size(found) > 0, F.aggregate(parts, state, add, lambda state: state["spans"])).otherwise(F.array().cast(_SPANS))


def _value(span: Column) -> Column:
    """The secret itself: of an assignment, what is assigned."""
    return F.when(span["kind"] == 0, F.regexp_extract(span["text"], ASSIGN, 2)).otherwise(span["text"])


def _blank(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, so that all else stays where it is."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(state: Column, span: Column) -> Column:
        start, end = F.greatest(state["at"], span["start"]), F.greatest(state["at"], span["end"])
        between = F.substring(text, state["at"] + 1, start - state["at"])
        return F.struct(end.alias("at"), F.concat(state["text"], between, F.repeat(F.lit(" "), end - start)).alias("text"))

    rest = lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), state, add, rest)).otherwise(text)


def _with_spans(docs: DataFrame, ratios: str, least_ratio: float) -> DataFrame:
    """Add ``_fixed``, spans of the three fixed forms, and ``_open``, random strings in what these leave."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumns({f"_match_{i}": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for i, pattern in enumerate((ASSIGN, ACCESS, HEX))})
    spans = [_spans(text, pattern, F.col(f"_match_{i}"), i) for i, pattern in enumerate((ASSIGN, ACCESS, HEX))]
    spans[0] = F.filter(spans[0], lambda span: F.length(_value(span)) >= LEAST_ASSIGNED)
    docs = docs.withColumn("_fixed", F.concat(*spans)).withColumn("_left", _blank(text, F.col("_fixed")))
    docs = docs.withColumn("_match_3", F.regexp_extract_all("_left", F.lit(CANDIDATE), F.lit(0)))
    docs = docs.withColumn("_random", F.filter(F.array_distinct("_match_3"), lambda text: _total_ratio(text, ratios) >= least_ratio))
    random = _spans(F.col("_left"), CANDIDATE, F.col("_match_3"), 3, lambda text: F.array_contains("_random", text))
    docs = docs.withColumn("_open", F.when(F.size("_random") > 0, random).otherwise(F.array().cast(_SPANS)))
    return docs.drop("_left", "_random", *[f"_match_{i}" for i in range(4)])


def _made_up(spark: SparkSession, letters: str, end: str = "") -> DataFrame:
    """Strings of 32 characters drawn evenly from ``letters`` by hash, the same ones each time."""
    draw = lambda i: F.substring(F.lit(letters), (F.pmod(F.xxhash64("id", i, F.lit(letters)), F.lit(len(letters))) + 1).cast("int"), F.lit(1))
    return spark.range(_SAMPLES).select(F.concat(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(32)), draw), ""), F.lit(end)).alias("text"))


def _random_ratio(docs: DataFrame) -> str:
    """Log ratios of the random strings' model to the ordinary strings', listed by pair of characters.

    Labelled samples: random strings are made up, as many of each kind, so that no kind of key is
    strange to the model because the texts hold few of it. Ordinary strings are the shorter ones of
    all texts, also in capitals, joined as in paths and names, and made-up numbers and ruled lines.
    There is a number for each pair of the alphabet, 4,489 in all, so they can go into the query as a
    constant.
    """
    spark = docs.sparkSession
    random = reduce(DataFrame.union, [_made_up(spark, letters, "==" if "+" in letters else "") for letters in _RANDOM])
    strings = F.filter(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0)), lambda text: F.length(text) < ORDINARY_END)
    joint = F.substring(F.lit("/_-"), F.length("text") % 3 + 1, F.lit(1))
    joined = F.array(F.concat(joint, "text", joint), F.concat(joint, F.upper("text"), joint))
    words = docs.select(F.explode(strings).alias("text")).select(F.explode(joined).alias("text"))
    lines = [_made_up(spark, letter) for letter in "+/_=-"]
    ordinary = reduce(DataFrame.union, [words, _made_up(spark, "0123456789"), *lines])
    pairs = lambda rows, positive: rows.select(F.explode(grams(F.col("text"), 2)).alias("gram"), F.lit(positive).alias("positive"))
    samples = pairs(random, True).union(pairs(ordinary, False))
    place = F.instr(F.lit(ALPHABET), F.substring("gram", 1, 1)) * 100 + F.instr(F.lit(ALPHABET), F.substring("gram", 2, 1))
    listed = F.array_sort(F.collect_list(F.struct(place.alias("place"), F.round("ratio", 3).cast("string").alias("ratio"))))
    ratios = fit_ratio(samples, ALPHABET, 2, doubt=_DOUBT)
    return ratios.agg(F.concat_ws(",", F.transform(listed, lambda pair: pair["ratio"]))).first()[0]


def _total_ratio(text: Column, ratios: str) -> Column:
    """The sum of the log ratios of a string's pairs of characters; above 0 it looks random."""
    table = F.split(F.lit(ratios), ",").cast("array<double>")
    place = lambda letter: F.instr(F.lit(ALPHABET), letter) - 1
    ratio = lambda pair: F.get(table, place(F.substring(pair, 1, 1)) * len(ALPHABET) + place(F.substring(pair, 2, 1)))
    return F.aggregate(grams(text, 2), F.lit(0.0), lambda total, pair: total + ratio(pair))


def find_secrets(docs: DataFrame, least_ratio: float = 10.0) -> DataFrame:
    """Add ``secrets``: spans (start, kind, end, text) of secrets in each text, in order.

    kind is an index into ``KINDS``; positions are characters from 0, ends exclusive. The first
    three kinds are found by their form: the text around an assigned value, access keys, and long
    hexadecimal numbers. Of what these leave, strings are added where a Markov model of
    random strings beats one of ordinary strings by ``least_ratio``, the log of how many times likelier
    it makes the whole string. The ordinary strings' model is trained on all texts first, so the texts
    are read twice; nothing but counts is shuffled. A null text has no secrets. Every row is returned; a column named secrets is replaced.
    """
    ratios = _random_ratio(docs)
    found = _with_spans(docs, ratios, least_ratio)
    return found.withColumn("secrets", F.array_sort(F.concat("_fixed", "_open"))).drop("_fixed", "_open")


def list_spans(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))
    return F.concat_ws(",", F.transform(spans, one))


def mask_secrets(docs: DataFrame, **options) -> DataFrame:
    """Replace each secret in ``text`` by ``MASK``; overlapping ones by a single mask.

    All rows and columns stay, one named ``secrets`` too: what was found in the text appears nowhere
    in the result. n_chars, where there is such a column, is counted anew.
    """
    rest = [name for name in docs.columns if name != "text"]
    found = find_secrets(docs.select("text", F.struct(*rest).alias("_rest")), **options)
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        text = F.when(span["start"] >= state["at"], F.concat(state["text"], between, F.lit(MASK))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), text.alias("text"))

    rest = lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    held = F.size("secrets") > 0
    masked = found.withColumn("text", F.when(held, F.aggregate("secrets", state, add, rest)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        counted = F.when(held, F.length("text")).otherwise(F.col("_rest.n_chars")).cast("long")
        masked = masked.withColumn("_rest", F.col("_rest").withField("n_chars", counted))
    return masked.select("text", "_rest.*").select(*docs.columns)
