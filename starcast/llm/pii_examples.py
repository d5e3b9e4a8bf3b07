"""Training examples for the PII tagger, for users without labelled data of their own."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, split, xxhash64

from starcast.llm.batches import make_text_udf
from starcast.llm.key_ranges import uniform_hash
from starcast.llm.pii_patterns import Span, find_pattern_spans
from starcast.runtime import materialize, create_small_dataframe

SPANS_COLUMN = "spans array<struct<kind string, start bigint, end bigint>>"

# Formats for synthetic values. Each placeholder is replaced by a random character of its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_PII_FORMATS = {
    "email": (
        "~~~~@~~~~~.org",
        "~~~.~~~~~@~~~~~~~.com",
        "~~~~_##@~~~#.~~~~.net",
        "^~~-^~@~~.de",
    ),
    "ip": ("1#.##.#.1##", "1##.1#.1##.##", "#.#.#.##", "2001:db8:%%%%::%%%:#%%%"),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "+## ## #### ####",
        "0## #######",
    ),
    "ssn": ("###-##-####",),
    "secret": (
        "%" * 40,
        "%" * 32,
        "%" * 18,
        "^^^^#" + "&" * 15,
        "~~~_" + "*" * 36,
        "*#" * 12,
    ),
    "name": (
        "^~~~ ^~~~~~",
        "^~~~~~ ^~~~",
        "^~~ ^~~~~~~~",
        "^~~~~ ^~~~~",
        "^~~~~~~ ^~~~~~~~~~",
    ),
    "address": ("## ^~~~~ Street", "#### ^~~~~~ Avenue", "# ^~~ Road", "### ^~~~ Lane"),
}
_NON_PII_FORMATS = {
    "words": (
        "~~~ ~~ ~~~~~",
        "~ ~~~~~~~~",
        "~~~~, ~~~~~~",
        "~~~~~~~~~~~~ ~~",
        "~" * 21,
    ),
    "heading": tuple(
        " ".join([("^" + letter * length) + punctuation] * num_words)
        for letter in "~^"
        for length in range(22)
        for punctuation, num_words in (("", 1), ("", 2), ("", 8), (",", 3))
    ),
    "number": (
        "#",
        "##",
        "###",
        "20##",
        "#.#",
        "#.##.#",
        "##,###",
        "20##-0#-1#",
        "##:##",
        "#-##",
    ),
    "link": (
        "https://~~~~~.org/~~~/####",
        "www.~~~~~~.com",
        "~~~~_~~~~.txt",
        "~~~#",
        "^^-^^",
    ),
}
_SENTENCE_TEMPLATES = (
    *(f"{{words}} {{{kind}}} {{words}}." for kind in _PII_FORMATS if kind != "name"),
    "Write to {email} or call {phone}.",
    "Phone: {phone}, fax {phone}",
    "{email}",
    "The request came from {ip} at {number}.",
    "Paid by card {card} on {number}.",
    "SSN: {ssn}",
    "password={secret} {words}",
    '{words} api_key = "{secret}"',
    "Dear {name}, {words} {words}.",
    "{words} Dr. {name} {words}.",
    "Mrs {name} lives at {address}. {heading} {words}.",
    "My name is {name}.",
    "Name: {name}",
    "{heading} {heading} {heading}",
    "{heading} {words} {number} {words}. {heading} {words}!",
    "{words} {heading}, version {number}.",
    "See {link} and page {number} of {heading}",
    "{number} {heading} {number}",
    "The name of the {words} is on the card; call it the key {words} down the road.",
)


def _render_template(template: str, rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for literal, field, _, _ in string.Formatter().parse(template):
        text += literal
        fmt = rng.choice((_PII_FORMATS | _NON_PII_FORMATS)[field]) if field else ""
        if field in _PII_FORMATS:
            spans.append(Span(field, len(text), len(text) + len(fmt)))
        text += "".join(
            rng.choice(_PLACEHOLDER_ALPHABETS.get(symbol, symbol)) for symbol in fmt
        )
    return text, spans


def generate_synthetic_examples(
    spark: SparkSession, variants: int = 40, seed: int = 0
) -> DataFrame:
    """Generate synthetic `text` and `spans` rows covering every PII kind, plus hard negatives."""
    rng = random.Random(seed)
    rows = [
        _render_template(template, rng)
        for template in _SENTENCE_TEMPLATES
        for _ in range(variants)
    ]
    return create_small_dataframe(spark, rows, f"text string, {SPANS_COLUMN}")


def _label_with_patterns(lines: pa.Array) -> dict:
    """Return each line's pattern spans, or null if it has a digit or @ outside those spans."""

    def label_line(line: str) -> list[Span] | None:
        spans = find_pattern_spans(line)
        positions = (match.start() for match in re.finditer("[0-9@]", line))
        all_covered = all(
            any(span.start <= pos < span.end for span in spans) for pos in positions
        )
        return spans if all_covered else None

    return {"spans": [label_line(line) for line in lines.to_pylist()]}


def sample_corpus_examples(
    docs: DataFrame, max_lines: int = 400, max_chars: int = 300
) -> DataFrame:
    """Return `text` and `spans` for a hash-based sample of short lines, labelled by patterns only.

    These give the tagger examples of the corpus's ordinary prose.
    """
    sampled_docs = docs.filter(uniform_hash("text") * docs.count() < max_lines)
    lines = sampled_docs.select(explode(split("text", "\n")).alias("text"))
    short_lines = lines.filter(F.length("text").between(1, max_chars)).distinct()
    sampled_lines = materialize(short_lines.orderBy(xxhash64("text")).limit(max_lines))
    spans = make_text_udf(_label_with_patterns, SPANS_COLUMN)("text")["spans"]
    return sampled_lines.select("text", spans.alias("spans")).dropna()
