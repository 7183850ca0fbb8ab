"""Credentials in texts: fixed patterns, and strings that a primed compressor finds new.

Three patterns always count: an assignment to a secret-sounding name, an access key id, and a
long run of hexadecimal digits. Further candidates are the bodies of private key blocks, and long
strings of letters and digits near a sensitive word or next in a list that began near one. Each is compressed with zstandard, primed with the text around it and with the
identifiers of the document, but not with copies of itself. An ordinary identifier is assembled from
known parts and costs few bytes; one that costs nearly as much as a random string of the same length
and alphabet is reported too.
"""

from __future__ import annotations

import bisect
import hashlib
import random
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm.common import read_table, whole_texts

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6
LEAST_COPY = 12

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT, LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
SENSITIVE = re.compile(r"key|secret|token|passw|credential|auth|bearer|private|signature", re.IGNORECASE)
KEY_BEGIN, KEY_END = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"), "-----END "
IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]{5,}")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Characters on either side that prime the compressor, and the nearer ones searched for a sensitive word.
AROUND, NEAR = 2000, 60
#: Share of what a random string adds to the compressed size that a candidate must add to count as new.
NOVELTY = 0.75
#: Parts of which names in code are commonly made.
COMMON_PARTS = """access account action address admin api app array auth backup base batch block bucket buffer build
cache call channel check class client cluster code column command config connection container content context control
cookie count create credential current data database date default delete device document domain driver email enable
engine entry environment error event export factory field file filter format frame function gateway global group handle
handler hash header history host image import index info input instance interface internal item job json key label
layer length level library limit link list load local lock log login manager map master memory message method metric
model module monitor name network node number object option order output package page parameter parser password path
policy pool private process profile project provider proxy public query queue random record request reset resource
response result role root route rule schema scope script search secret section server service session set settings
shared signature size socket source stack start state status step storage store stream string style system table tag
target task template test text thread time token total type update upload url user util validate value vector version
view window worker write"""
#: Share of its letters from which on known parts make a string an ordinary name.
NAMED = 0.5
#: Alphabets of random strings, the smallest first.
ALPHABETS = [string.digits + "ABCDEF", string.digits + "abcdef", string.digits + string.ascii_uppercase,
             string.digits + string.ascii_lowercase, string.digits + string.ascii_letters + "+/"]
MASK = "[SECRET]"


def primed_compressor(known: str) -> zstandard.ZstdCompressor:
    """A compressor that has seen ``known``, which it reads once for all strings."""
    primed = zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    primed.precompute_compress(level=9)
    return zstandard.ZstdCompressor(dict_data=primed, write_content_size=False, write_dict_id=False)


def marginal_bytes(candidate: str, around: str, press: zstandard.ZstdCompressor) -> int:
    """Compressed bytes that ``candidate`` adds after the text around it."""
    return len(press.compress((around + candidate).encode())) - len(press.compress(around.encode()))


def _key_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Places of the bodies of private key blocks, without white space around them."""
    at = 0
    while header := KEY_BEGIN.search(text, at):
        at = text.find(KEY_END, header.end())
        if at < 0:
            return
        body = text[header.end():at]
        if body.strip():
            yield header.end() + len(body) - len(body.lstrip()), header.end() + len(body.rstrip())


def _merged(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that spans cover, in order."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _candidates(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Places of strings in a sensitive context that ``found`` does not have."""
    blocks = list(_key_blocks(text))
    yield from blocks
    starts, ends = _merged([(start, end) for start, _, end in found] + blocks)
    carried = -NEAR - 1  # end of the last string in a sensitive context, which the next in a list shares
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if not (DIGIT.search(m[0]) and LETTER.search(m[0])):
            continue
        if start - carried > NEAR and not SENSITIVE.search(text, max(0, start - NEAR), start) and not SENSITIVE.search(text, end, end + NEAR):
            continue
        carried = end
        before = bisect.bisect_left(starts, end)  # covered stretches that begin before the string ends
        if not before or ends[before - 1] <= start:
            yield start, end


def _random_like(candidate: str) -> str:
    """A random string with the length and the alphabet of ``candidate``, always the same one."""
    symbols = set(candidate)
    alphabet = next((a for a in ALPHABETS if symbols <= set(a)), ALPHABETS[-1])
    return "".join(random.Random(len(candidate)).choices(alphabet, k=len(candidate)))


def _novel(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    candidates = list(_candidates(text, found))
    if not candidates:
        return
    # Names of the document that also occur outside the candidates.
    names = Counter(x for x in IDENTIFIER.findall(text) if not DIGIT.search(x))
    names.subtract(x for start, end in candidates for x in IDENTIFIER.findall(text[start:end]))
    others = COMMON_PARTS + " " + " ".join(x for x, n in names.items() if n > 0)
    press, parts = primed_compressor(others), {x.lower() for x in NAME_PART.findall(others)}
    for start, end in candidates:
        candidate = text[start:end]
        letters = NAME_PART.findall(candidate)
        if sum(len(x) for x in letters if len(x) > 2 and x.lower() in parts) >= NAMED * sum(map(len, letters)):
            continue
        reach = AROUND + end - start  # a copy that begins within AROUND is there in full
        before, after = text[max(0, start - reach):start], text[end:end + reach]
        # A copy may stand alone where this one follows the name that it is assigned to.
        for part in {candidate, *(x for x in candidate.split("=") if len(x) >= LEAST_COPY)}:
            before, after = (x.replace(part, " " * len(part)) for x in (before, after))
        around = f"{before[-AROUND:]} {after[:AROUND]} "
        if marginal_bytes(candidate, around, press) >= NOVELTY * marginal_bytes(_random_like(candidate), around, press):
            yield start, 3, end


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in order; places in code points, ``end`` exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found + list(_novel(text, found)))


def redact(text: str, mask: str = MASK) -> str:
    """The text with every secret (overlapping spans as one) replaced by ``mask``."""
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def redacted(text: Column | str) -> Column:
    """A text column with its secrets masked; null stays null."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if x is None else redact(x) for x in batch.to_pylist()], pa.string())

    # The annotations above are strings here, so the kind of function is named.
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(F.col(text) if isinstance(text, str) else text)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(texts: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, n_novel, base_sha256, spans) for rows (doc_id, text).

    ``spans`` lists ``kind:start:end``; ``base_sha256`` is the digest of the list without novel
    strings. A text without secrets has an empty list.
    """
    names = [f"n_{k}" for k in KINDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(x) for x in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s[1] == k for s in spans) for spans in found], pa.int64()) for k in range(len(KINDS))]
            digests = [hashlib.sha256(_listed([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
            yield pa.record_batch([batch.column("doc_id"), *counts, pa.array(digests, pa.string()),
                                   pa.array(map(_listed, found), pa.string())], ["doc_id", *names, "base_sha256", "spans"])

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", base_sha256 string, spans string"
    return texts.select("doc_id", "text").mapInArrow(run, schema)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in every document."""
    return scan(whole_texts(read_table(spark, data_dir, "documents")))
