"""Secrets in texts, plain or wrapped in layers of encoding.

A text is scanned as it stands. Then a worklist unwraps it: percent escapes, Unicode
escapes, and base64 with or without compression are each replaced by what they encode,
and every new layer is scanned and unwrapped again until nothing changes. A layer seen
before is not taken up twice, so texts that decode to each other come to an end. Each
layer knows which characters of the text its own characters came from.
"""

from __future__ import annotations

import binascii
import codecs
import re
import string
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The kinds of secret, in the order in which they are listed at equal starts.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
#: Where base64 may begin: at the start of a run or behind a separator in it. Neither text nor
#: compressed data begins with a separator.
BASE64 = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z0-9+/_-]{16})[A-Za-z0-9]")
BASE64_LINE = re.compile(r"(?:\r?\n[\x20\t]*)?([A-Za-z0-9+/_-]+)")
BASE64_END = re.compile(r"={0,2}")
#: Compressed content is held and searched in parts of about this many bytes.
PART = 1 << 24
#: The characters of secrets and encoded runs. No secret in any layer goes across another one.
INSIDE = string.ascii_letters + string.digits + "+/_-=.%\\:\"' \t\r\n"

Edit = tuple[int, int, str]
Span = tuple[int, int, int]


def scan(text: str) -> list[Span]:
    """``(start, kind, end)`` of every secret that stands in ``text`` unencoded."""
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    return sorted(spans)


def percent_edits(text: str) -> Iterator[tuple[int, int, Iterable[str]]]:
    """Runs of percent escapes that hold UTF-8."""
    for found in PERCENT.finditer(text) if "%" in text else ():
        try:
            yield found.start(), found.end(), [bytes.fromhex(found[0].replace("%", "")).decode()]
        except UnicodeDecodeError:
            continue


def unicode_edits(text: str) -> Iterator[tuple[int, int, Iterable[str]]]:
    """Runs of four-digit Unicode escapes, surrogate pairs joined."""
    for found in UNICODE.finditer(text) if "\\u" in text else ():
        try:
            yield found.start(), found.end(), [bytes.fromhex(found[0].replace("\\u", "")).decode("utf-16-be")]
        except UnicodeDecodeError:
            continue


def base64_edits(text: str, wrapped: bool = False) -> Iterator[tuple[int, int, Iterable[str]]]:
    """Base64 that holds UTF-8, or anything under gzip or zlib.

    A run in which other characters follow the text is read as far as it holds text. Each line
    is read by itself or, if ``wrapped``, lines of equal width and a shorter last one together.
    """
    at = 0
    while found := BASE64.search(text, at):
        start = at = found.start()
        at += 1
        head = decoded(text[start : start + 16])
        if not is_packed(head) and utf8_length(head) < len(head):
            continue
        lines, data = base64_run(text, start, wrapped)
        if wrapped and len(lines) < 2:
            continue
        end = BASE64_END.match(text, lines[-1][1]).end()
        if depth := compression(data):
            yield start, end, text_parts(inflated(data, depth))
        else:
            size = utf8_length(data, final=True)
            if size < len(data):
                size -= size % 3
                end = place(lines, size // 3 * 4)
            if size < len(head):
                continue
            yield start, end, [data[:size].decode("utf-8", "ignore")]
        at = end


def wrapped_edits(text: str) -> Iterator[tuple[int, int, Iterable[str]]]:
    """Base64 that goes on over line ends."""
    return base64_edits(text, wrapped=True) if "\n" in text else iter(())


def base64_run(text: str, start: int, wrapped: bool) -> tuple[list[tuple[int, int]], bytes]:
    """The lines of the base64 run at ``start`` and what they hold.

    The run is read in growing parts, and no further than its content makes sense. So many
    places that only look like the start of compressed data do not cost the whole run each.
    """
    size = 1 << 10
    while True:
        part = text[start : start + size]
        lines = base64_lines(part, 0, wrapped)
        data = decoded("".join(part[a:b] for a, b in lines))
        whole = start + size >= len(text) or part[lines[-1][1] :].strip(" \t\r\n")
        senseless = breaks_off(data) if is_packed(data) else utf8_length(data) < len(data)
        if whole or senseless and len(lines) > wrapped:
            return [(start + a, start + b) for a, b in lines], data
        size *= 8


def breaks_off(data: bytes) -> bool:
    """Whether the first gzip or zlib stream in ``data`` is damaged, rather than cut."""
    stream = zlib.decompressobj(zlib.MAX_WBITS | 32)
    try:
        while data and not stream.eof:
            stream.decompress(data, PART)
            data = stream.unconsumed_tail
    except zlib.error:
        return True
    return False


def base64_lines(text: str, start: int, wrapped: bool) -> list[tuple[int, int]]:
    """Where the lines of the base64 run at ``start`` stand."""
    lines = [BASE64_LINE.match(text, start).span(1)]
    width = lines[0][1] - start
    while wrapped and (line := BASE64_LINE.match(text, lines[-1][1])) and len(line[1]) <= width:
        lines.append(line.span(1))
        if len(line[1]) < width:
            break
    return lines


def place(lines: list[tuple[int, int]], count: int) -> int:
    """Where the first ``count`` characters of ``lines`` end in the text."""
    for start, end in lines:
        if count <= end - start:
            return start + count
        count -= end - start
    return lines[-1][1]


def decoded(run: str) -> bytes:
    """The bytes of unpadded base64 in either alphabet; a single character left over holds none."""
    run = run[: len(run) - (len(run) % 4 == 1)].replace("-", "+").replace("_", "/")
    return binascii.a2b_base64(run + "=" * (-len(run) % 4))


def utf8_length(data: bytes, final: bool = False) -> int:
    """How many bytes at the start of ``data`` are UTF-8; unless ``final``, the last character may be cut."""
    try:
        codecs.utf_8_decode(data, "strict", final)
    except UnicodeDecodeError as error:
        return error.start
    return len(data)


def is_packed(data: bytes) -> bool:
    """Whether ``data`` begins like a gzip or zlib stream."""
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0


def compression(data: bytes) -> int:
    """How many layers of gzip or zlib lie around the content of ``data``."""
    first, seen = data[:PART], set()
    # Data that inflates to itself is taken up once.
    while is_packed(first) and first not in seen:
        seen.add(first)
        first = next(inflated(data, len(seen)), b"")
        if not first:
            return len(seen) - 1
    return len(seen)


def inflated(data: bytes, depth: int) -> Iterator[bytes]:
    """``data`` inflated ``depth`` times, in parts."""
    parts = iter([data])
    for _ in range(depth):
        parts = inflate(parts)
    return parts


def inflate(parts: Iterator[bytes]) -> Iterator[bytes]:
    """The content of all gzip or zlib streams that follow each other, in parts.

    Zeros behind a stream are padding, and other bytes there stand as they are. Content that
    breaks off before it fills a part is none.
    """
    stream, data, plain, ended = zlib.decompressobj(zlib.MAX_WBITS | 32), b"", bytearray(), False
    for part in parts:
        data += part
        while True:
            if stream.eof:
                data = data.lstrip(b"\0")
                if len(data) < 2:
                    break
                if not is_packed(data):
                    plain += data
                    data = b""
                    break
                stream = zlib.decompressobj(zlib.MAX_WBITS | 32)
            try:
                found = stream.decompress(data, PART)
            except zlib.error:
                if ended or len(plain) >= PART:
                    yield bytes(plain)
                return
            plain += found
            data = stream.unused_data if stream.eof else stream.unconsumed_tail
            ended |= stream.eof
            if len(plain) >= PART:
                yield bytes(plain)
                plain.clear()
                ended = True
            if not stream.eof and not data and len(found) < PART:
                break
        if ended and len(plain) >= PART:
            yield bytes(plain)
            plain.clear()
    if ended and plain:
        yield bytes(plain)


def text_parts(parts: Iterator[bytes]) -> Iterator[str]:
    """Text in parts that end where no secret and no encoded run can go on."""
    decoder, held = codecs.getincrementaldecoder("utf-8")("replace"), ""
    for part in parts:
        held += decoder.decode(part)
        if cut := len(held.rstrip(INSIDE)):
            yield held[:cut]
            held = held[cut:]
    yield held + decoder.decode(b"", True)


def outer(parts: Iterable[str], search: Callable[[str], None]) -> str:
    """The first and last of ``parts``, which touch the text around them; ``search`` gets those between."""
    parts = iter(parts)
    first, last = next(parts, ""), ""
    for part in parts:
        if last:
            search(last)
        last = part
    return first + last


UNWRAP = (percent_edits, unicode_edits, base64_edits, wrapped_edits)


@dataclass
class Layer:
    """A text with the stretches of the original that its own stretches came from.

    Stretch ``i`` begins at ``starts[i]`` and came from ``sources[i]``: start, end, and
    whether the characters stand one for one.
    """

    text: str
    starts: list[int]
    sources: list[tuple[int, int, bool]]

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """Where ``text[start:end]`` came from, and whether all of it was plain there."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a, b = self.sources[first], self.sources[last]
        begin = a[0] + start - self.starts[first] if a[2] else a[0]
        stop = b[0] + end - self.starts[last] if b[2] else b[1]
        return begin, stop, all(s[2] for s in self.sources[first : last + 1])

    def edited(self, edits: list[Edit]) -> Layer:
        """The next layer, with each edit's stretch replaced."""
        parts, starts, sources, size, at = [], [], [], 0, 0
        for start, end, plain in [*edits, (len(self.text), len(self.text), "")]:
            while at < start:
                i = bisect_right(self.starts, at) - 1
                stop = min(start, self.starts[i + 1] if i + 1 < len(self.starts) else start)
                one_for_one = self.sources[i][2]
                starts.append(size)
                sources.append((*self.source(at, stop)[:2], one_for_one))
                parts.append(self.text[at:stop])
                size += stop - at
                at = stop
            if plain:
                starts.append(size)
                sources.append((*self.source(start, end)[:2], False))
                parts.append(plain)
                size += len(plain)
            at = end
        return Layer("".join(parts), starts, sources)


def hidden(text: str, around: frozenset[str] = frozenset()) -> set[Span]:
    """Secrets that show only once layers of encoding are unwrapped, at their place in ``text``.

    ``around`` holds the texts that ``text`` itself was found in.
    """
    spans: set[Span] = set()
    work = [Layer(text, [0], [(0, len(text), True)])]
    seen = {text, *around}
    while work:
        layer = work.pop()
        outside = around | {text, layer.text}
        for unwrap in UNWRAP:
            edits = []
            for start, end, parts in unwrap(layer.text):
                begin, stop, _ = layer.source(start, end)

                def search(part: str) -> None:
                    if part not in outside:
                        inside = {*scan(part), *hidden(part, outside)}
                        spans.update((begin, kind, stop) for _, kind, _ in inside)

                edits.append((start, end, outer(parts, search)))
            if not edits:
                continue
            inner = layer.edited(edits)
            if inner.text in seen or not inner.text:
                continue
            seen.add(inner.text)
            work.append(inner)
            for start, kind, end in scan(inner.text):
                begin, stop, plain = inner.source(start, end)
                if not plain:
                    spans.add((begin, kind, stop))
    return spans


SPAN = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, found)`` for every row of ``docs (doc_id, text)``.

    ``base`` lists the secrets that stand in the text unencoded and ``found`` these and the
    hidden ones, each with its kind and its place in the text in code points, by start.
    Null and empty texts hold none. Repeated rows are searched each; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
        for batch in batches:
            base, found = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                plain = scan(text)
                base.append(named(plain))
                found.append(named(sorted({*plain, *hidden(text)})))
            columns = [batch.column("doc_id"), pa.array(base, pa.list_(kind)), pa.array(found, pa.list_(kind))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "base", "found"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(search, f"doc_id long, base {SPAN}, found {SPAN}")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text``, hidden ones included, replaced by ``mark``.

    Rows, other columns and null texts stay as they are.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value in batch.column("text"):
                text = value.as_py()
                if text:
                    parts, at = [], 0
                    for start, _, end in sorted({*scan(text), *hidden(text)}):
                        if start >= at:
                            parts += [text[at:start], mark]
                        at = max(at, end)
                    text = "".join([*parts, text[at:]])
                texts.append(text)
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(redact, docs.schema)
