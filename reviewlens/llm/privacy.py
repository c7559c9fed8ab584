"""Personal data in texts, also where it is disguised.

Plain identifiers are found by one pattern for each kind.  Disguised ones are
found on a normalised copy of the text, made by a chain of small transducers:
look-alike letters and digits become ASCII, spelled digits become digits, and
spelled "at" and "dot" become their signs.  Each transducer remembers what it
rewrote, so a span found on the copy is mapped back through the chain to the
characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A run of digits is tried from its start only: what fails there fails further on.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    """Leftmost matches of a local part, an at sign and a domain with a dot.

    Works outwards from each at sign: a local part cannot hold one, so the leftmost
    match starts where the run of local characters before the sign does.
    """
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def passes_luhn(number: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(c), 10)) for c in number[-2::-2])
    return (doubled + sum(int(c) for c in number[-1::-2])) % 10 == 0


def ips(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        parts = (part.lstrip("0") for part in m[0].split("."))
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
            yield m.span()


def cards(text: str) -> Iterator[Span]:
    for m in CARD.finditer(text):
        number = digits(m[0])
        if 13 <= len(number) <= 19 and passes_luhn(number):
            yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in PHONE.finditer(text):
        if 9 <= len(digits(m[0])) <= 15:
            yield m.span()


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = {"email": emails, "ip": ips, "card": cards, "phone": phones}

#: Cyrillic and Greek letters that look like the Latin letter below them.
LOOKALIKE = "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαονρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
LATIN = "aeopcyxijsdhqwABEKMHOPCTXIJSaovpABEZHIKMNOPTYX"
#: Characters that take no room on the page: soft hyphen, zero-width space, joiners, word joiner, byte order mark.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"


def compatible_forms() -> dict[str, str]:
    """Full-width, mathematical, circled and superscript forms of single ASCII characters."""
    blocks = [(0x00B2, 0x00BA), (0x2070, 0x209D), (0x2460, 0x2474), (0xFF01, 0xFF5F), (0x1D400, 0x1D800)]
    forms = ((chr(c), unicodedata.normalize("NFKC", chr(c))) for a, b in blocks for c in range(a, b))
    return {c: form for c, form in forms if len(form) == 1 and "!" <= form <= "~"}


FOLDED = compatible_forms() | dict(zip(LOOKALIKE, LATIN, strict=True)) | dict.fromkeys(INVISIBLE, "")
#: Where all of these lie: the soft hyphen, superscripts and whatever follows the Latin blocks.
FOLDABLE = re.compile("[\u00ad\u00b2-\u00ba\u0180-\U0010ffff]")

#: Digits as English, German, French and Spanish spell them, and the word for the plus sign.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4",
    "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
DIGIT_WORD = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
DOT_WORD = r"(?:\s*[\[({<]\s*(?:dot|punkt|point|punto|\.)\s*[\])}>]\s*|\s+(?:dot|punkt|point|punto)\s+)"
AT_WORD = r"(?:\s*[\[({<]\s*(?:at|@|arroba)\s*[\])}>]\s*|\s+(?:at|arroba)\s+)"
#: At least three spelled digits in a row, so that prose keeps its words.
SPELLED_DIGITS = re.compile(
    rf"(?<!\w)(?:plus[\s-]+)?{DIGIT_WORD}(?:(?:[\s,-]+|{DOT_WORD}){DIGIT_WORD}){{2,}}(?!\w)", re.IGNORECASE
)
DIGIT_TOKEN = re.compile(rf"(plus)[\s-]+|({DIGIT_WORD})|({DOT_WORD})|([\s,-]+)", re.IGNORECASE)
#: Words before "at" that lead to a place or a site and are nobody's name.
NO_NAME = (
    r"(?:am|are|available|be|been|found|her|him|hosted|is|it|look|looked|looking|me|more|online|or|and|them|us|visit|was|were|you)"
)
#: A host that can take mail: it ends in letters of one case, unlike a time, a price or the end of a sentence.
MAIL_HOST = r"(?!www\.)(?:[A-Za-z0-9-]+\.)+(?-i:[a-z]{2,}|[A-Z]{2,})(?![A-Za-z0-9-])"
#: The bare word "at" before a host, where it is no sign.
PROSE_AT = (
    rf"(?:{NO_NAME}\s+at\s+[A-Za-z0-9-]+(?:\.|{DOT_WORD})[A-Za-z0-9-]|"
    rf"[A-Za-z0-9._%+-]+\s+at\s+(?!{MAIL_HOST})[A-Za-z0-9-]+\.[A-Za-z0-9-])"
)
#: A spelled at sign counts only between a name and a host with a dot, spelled or not.
DISGUISED_EMAIL = re.compile(
    rf"(?<![A-Za-z0-9._%+-])(?!{PROSE_AT})[A-Za-z0-9._%+-]+(?:(?P<dots>{DOT_WORD})[A-Za-z0-9_%+-]+)?"
    rf"(?:{AT_WORD}|@)[A-Za-z0-9-]+(?:(?:{DOT_WORD}|\.)[A-Za-z0-9-]+)+",
    re.IGNORECASE,
)
#: Four numbers with dots between them, any of which may be spelled.
DISGUISED_IP = re.compile(rf"(?<![\w.])[0-9]{{1,3}}(?:(?:{DOT_WORD}|\.)[0-9]{{1,3}}){{3}}(?!\w)", re.IGNORECASE)
SPELLED_SIGN = re.compile(rf"(?P<at>{AT_WORD})|(?P<dot>{DOT_WORD})", re.IGNORECASE)
#: Stands in every text that has a disguised address.
SIGN_HINT = re.compile(
    r"[\s\[({<](?:dot|punkt|point|punto)[\s\])}>]|[\[({<]\s*(?:at|@|arroba|\.)\s*[\])}>]"
    r"|\s(?:at|arroba)\s+[A-Za-z0-9-]+\.[A-Za-z0-9-]",
    re.IGNORECASE,
)


class Rewrite:
    """A rewritten text that knows which source characters each of its parts came from."""

    def __init__(self, source: str, edits: list[tuple[int, int, str]]):
        """``edits``: source start, source end and new text, in order and without overlap."""
        self.starts: list[int] = []  # of the edits, in the rewritten text
        self.ends: list[int] = []
        self.edits = edits
        parts, at, length = [], 0, 0
        for start, end, new in edits:
            parts += [source[at:start], new]
            length += start - at
            self.starts.append(length)
            length += len(new)
            self.ends.append(length)
            at = end
        self.text = "".join([*parts, source[at:]])

    def character(self, at: int) -> Span:
        """The source span of one character of the rewritten text."""
        k = bisect_right(self.ends, at)
        if k < len(self.edits) and self.starts[k] <= at:
            return self.edits[k][:2]
        source = at - self.ends[k - 1] + self.edits[k - 1][1] if k else at
        return source, source + 1

    def to_source(self, start: int, end: int) -> Span:
        """The source span of a span of the rewritten text."""
        return self.character(start)[0], self.character(end - 1)[1]

    def touches(self, start: int, end: int) -> bool:
        """Whether a span of the rewritten text holds anything that was rewritten."""
        return bisect_left(self.starts, end) > bisect_right(self.ends, start)


def fold_lookalikes(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), FOLDED[m[0]]) for m in FOLDABLE.finditer(text) if m[0] in FOLDED]


def names_digits(text: str) -> bool:
    """Whether any word of the text is a spelled digit; quicker than the pattern for a run of them."""
    return not DIGIT_WORDS.keys().isdisjoint(text.lower().replace("-", " ").replace(",", " ").split())


def spell_out_digits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for run in SPELLED_DIGITS.finditer(text):
        for m in DIGIT_TOKEN.finditer(text, *run.span()):
            new = "+" if m[1] else DIGIT_WORDS[m[2].lower()] if m[2] else "." if m[3] else ""
            edits.append((*m.span(), new))
    return edits


def spell_out_signs(text: str) -> list[tuple[int, int, str]]:
    edits, done = [], 0
    for found in sorted(m.span() for pattern in (DISGUISED_EMAIL, DISGUISED_IP) for m in pattern.finditer(text)):
        for m in SPELLED_SIGN.finditer(text, max(done, found[0]), found[1]):
            edits.append((*m.span(), "@" if m["at"] else "."))
            done = m.end()
    return edits


def disguised(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of identifiers that show only on the normalised text."""
    chain = []
    steps = ((FOLDABLE.search, fold_lookalikes), (names_digits, spell_out_digits), (SIGN_HINT.search, spell_out_signs))
    for hint, transducer in steps:
        if hint(text) and (edits := transducer(text)):
            chain.append(Rewrite(text, edits))
            text = chain[-1].text
    found = []
    for kind in KINDS if chain else ():
        for start, end in FINDERS[kind](text):
            rewritten = False
            for layer in reversed(chain):
                rewritten |= layer.touches(start, end)
                start, end = layer.to_source(start, end)
            if rewritten:
                found.append((kind, start, end))
    return found


def find_spans(text: str) -> list[dict]:
    """All spans of personal data, by kind and then start, in code points.

    ``plain`` marks those that stand in the text as they are.  A disguised span
    that lies within a plain one of its kind adds nothing and is left out.
    """
    spans = []
    hidden = disguised(text)
    for kind in KINDS:
        plain = list(FINDERS[kind](text))
        more = [s for k, *s in hidden if k == kind and not any(a <= s[0] and s[1] <= b for a, b in plain)]
        spans += sorted([(a, b, kind, True) for a, b in plain] + [(a, b, kind, False) for a, b in more])
    return [{"kind": kind, "start": a, "end": b, "plain": plain} for a, b, kind, plain in spans]


def redact(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind in angle brackets."""
    parts, at = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"<{span['kind'].upper()}>"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


SPANS_TYPE = "array<struct<kind:string,start:int,end:int,plain:boolean>>"
SPANS_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])
)


def spans_of_texts(texts: pa.Array) -> pa.Array:
    return pa.array((find_spans(t.as_py() or "") for t in texts), SPANS_ARROW)


def redact_texts(texts: pa.Array) -> pa.Array:
    return pa.array((None if (text := t.as_py()) is None else redact(text) for t in texts), pa.string())


def personal_data(text: Column | str) -> Column:
    """Spans of personal data of each text; a null text has none."""
    return F.arrow_udf(spans_of_texts, SPANS_TYPE)(text)


def redacted(text: Column | str) -> Column:
    """Each text without its personal data; null stays null."""
    return F.arrow_udf(redact_texts, "string")(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """Documents with personal data replaced in ``text``, and ``n_chars`` to match where there is one.

    Rows, their other columns and null texts stay as they are.
    """
    clean = docs.withColumn("text", redacted("text"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: plain spans counted by kind, a digest of them, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = docs.select("doc_id", personal_data("text").alias("found"))
    plain = F.filter("found", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(joined_spans(plain), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"),
    )
