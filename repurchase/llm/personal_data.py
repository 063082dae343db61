"""Personal data in texts: strict formats by rule, looser ones by boosted trees.

Addresses of mail and machines, card and phone numbers in their usual formats are always
found. Beyond them, generators with high recall propose spans that may overlap: numbers in
groups, long tokens, values after words such as "password", mail addresses spelled around
the at sign, bank accounts (IBAN) and machine addresses of version 6. Boosted trees judge
each by its format and the text around it. A limit for each generator selects those to
redact; it is set on sentences unlike those that the trees were fitted on.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from repurchase.llm.boosting import BoostedTrees
from repurchase.llm.texts import id_and_text, map_batches, read_table

KINDS = ("email", "ip", "card", "phone", "number", "secret", "address", "account", "machine")
BASE = KINDS[:4]
ACCOUNT = KINDS.index("account")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match takes a run of digits to its end, so another can't start within one.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CREDENTIAL = (
    r"(?:(?:api|access|private|secret|auth|session)[ _-]?key|passw(?:or)?ds?|passphrase|passcode"
    r"|(?<!com)(?<!by)(?<!tres)(?<!sur)(?<!over)(?<!under)pass|pwd|secret|token|credentials?)[\"']?"
)
_ASSIGN = r"(?: is)?[ \t]{0,8}(?:=>|[:=])[ \t]{0,8}"
_ANY = re.compile(r"[0-9@]|[(\[](?:at|AT)[)\]]")
_STEMS = ("pass", "pwd", "secret", "token", "key", "credential")  # one is in each credential word
_ASSIGNED = re.compile(rf"{_CREDENTIAL}{_ASSIGN}[\"']?\Z", re.I)
_NAMED = re.compile(rf"{_CREDENTIAL}(?:{_ASSIGN}| is | )[\"']?\Z", re.I)

#: What follows a credential word, of any length and characters: a quoted text or all up to a space.
_VALUE = re.compile(
    rf"(?i:{_CREDENTIAL}(?:{_ASSIGN}| is (?!{_CREDENTIAL})| (?!{_CREDENTIAL})))"
    r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|[\"']?(\S*[^\s.,;)\]}\"']))"
)

GENERATORS = {
    "number": re.compile(r"(?<![\w.+-])\(?[0-9][0-9 ().-]{5,30}[0-9](?![\w-])"),
    "secret": re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "machine": re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])"),
    "address": re.compile(r"(?<![\w.])[\w.+-]{1,64} ?[(\[](?:at|AT)[)\]] ?[\w-]{1,64}(?: ?[(\[](?:dot|DOT)[)\]] ?[\w-]{1,64}|\.[\w-]{1,64})+"),
}
_PRIVATE = re.compile(r"call|phone|tel|mobile|cell|fax|reach|contact|mail|ssn|social|passport|account|iban|pass|pwd|secret|token|key|credential|login", re.I)
_PUBLIC = re.compile(r"isbn|issn|version|page|year|since|until|commit|sha|hash|digest|build|serial|order|invoice|price|date|http|www|total|file|uuid|id\b", re.I)


class Span(NamedTuple):
    """A place in a text, in characters, the end exclusive."""

    start: int
    order: int  # of the kind
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.order]}:{self.start}:{self.end}"


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _account_value(account: str) -> int:
    """The number whose remainder by 97 is 1 if an account's check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4] if c != " "))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks back from each at sign, which stays linear in texts without spaces."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        first = max(end, text.rfind("@", end, at) + 1)
        if start := len(text[first:at].rstrip(_LOCAL)) + first - at:
            yield at + start, (end := domain.end())


def base_spans(text: str) -> list[Span]:
    """Spans of the usual formats, each kind found on its own; failing matches are dropped."""
    found = [Span(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
            found.append(Span(match.start(), 1, match.end()))
    for order, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (order == 3 or passes_luhn(digits)):
                found.append(Span(match.start(), order, match.end()))
    return sorted(found)


def _may_name_credential(text: str) -> bool:
    text = text.lower()
    return any(stem in text for stem in _STEMS)


def _account_end(text: str, start: int, end: int) -> int:
    """Where an account ends that words in capitals may follow: after the last group with which its check digits are right."""
    cut = end
    while cut - start > 14:
        if _account_value(text[start:cut]) % 97 == 1:
            return cut
        cut = text.rfind(" ", start, cut)
    return end


def candidates(text: str) -> list[Span]:
    """All spans that the generators propose, each once."""
    found = {Span(m.start(), KINDS.index(kind), m.end()) for kind, pattern in GENERATORS.items() for m in pattern.finditer(text)}
    found = {s._replace(end=_account_end(text, s.start, s.end)) if s.order == ACCOUNT else s for s in found}
    if _may_name_credential(text):
        found |= {Span(m.start(m.lastindex), KINDS.index("secret"), m.end(m.lastindex)) for m in _VALUE.finditer(text)}
    return sorted(found)


def features(text: str, span: Span) -> list[float]:
    """Format of the span and what stands around it."""
    own = text[span.start : span.end]
    before, after = text[max(0, span.start - 24) : span.start], text[span.end : span.end + 8]
    groups = re.findall("[0-9]+", own)
    digits = sum(map(len, groups))
    runs = re.findall("[a-z]+|[A-Z]+|[0-9]+", own)
    return [
        span.order, len(own), digits / len(own), digits, len(groups), max(map(len, groups), default=0),
        len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
        sum(c.isupper() for c in own) / len(own), sum(c.islower() for c in own) / len(own),
        len(set(own)) / len(own), sum(c in "0123456789abcdefABCDEF" for c in own) / len(own),
        own.count(" "), own.count("."), own.count("-"), own[0] == "(",
        bool(_PRIVATE.search(before)), bool(_PUBLIC.search(before)),
        before[-1:] in "=:", before[-1:] in "\"'`/#", after[:1] in "\"'`/%", bool(_PRIVATE.search(own)),
        bool(_NAMED.search(before)), bool(_ASSIGNED.search(before)), sum(not c.isalnum() for c in own) / len(own),
        min(sum(map(str.isupper, own)), sum(map(str.islower, own))), len(runs) / len(own), max((len(run) for run in runs if run.islower()), default=0), own.count(":"), "::" in own,
        span.order == ACCOUNT and _account_value(own) % 97 == 1,
    ]


#: Shapes of made-up examples: 0 is a digit, x a hexadecimal digit, A a capital, a a letter, W a word,
#: * a letter or digit, and ## the check digits of the account around them.
PRIVATE_SHAPES = {
    "number": ("call 000-000-0000", "phone (000) 000-0000", "W (000) 000-0000", "W 000-000-0000 W", "ssn 000-00-0000", "W 000-00-0000 W", "tel 00000 000000", "mobile 0000 000 000", "fax: 000.000.0000"),
    "secret": ("password=xxxxxxxxxxxxxxxxxx", "W AAAA0AAA00AAA0AA0A0A W", "token: xxxxxxxxxxxxxxxxxxxxxxxx", "secret=aaAa0a0AaAa00aAa", "W AAAA0AA00AA0AA0AAA00 W", "api_key=aaaa0000aaaa00aa", "pwd: xxxxxxxxxxxxxx",
               "password=W0", "W password: W W", "pwd=W", "PASSWORD = 'W W W'", 'W "password": "W-W!"', "password=00000", "secret: W!W#00", "W password is W00 W", "W password aaAa00! W",
               "token=" + "aA0a" * 50, "W " + "A0aa0AaA" * 30 + " W", "W " + "0AaaAa0A" * 18 + " W", "W " + "aA0A0aaA" * 60 + " W", "access_key=AAAAAAAAAAAAAAAAAAAA", "passphrase: W-W-W-W",
               "W ghp_" + "*" * 36 + " W", "W sk-" + "*" * 48, "W W_" + "*" * 30 + " W", "W with W-" + "*" * 24 + ".", "W W-000000000000-" + "*" * 24 + " W", "W " + "*" * 40 + " W"),
    "account": ("W AA## 0000 0000 0000 0000 00 W", "iban AA##000000000000000000", "W AA##000000000000000000 W", "W AA##0000000000000000 W", "W AA## AAAA 0000 0000 0000 00", "to AA##AAAA0000000000 W", "W AA## 0000 0000 0000 0000 0000 W", "account: AA##00000AAAAAAAAAAAA"),
    "machine": ("W xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx W", "host fe80::xxxx:xxxx:xxxx:xxxx W", "W 2001:xxx:xxxx::xx", "from 2001:xxxx:xxxx:xxxx::x W", "W fd00:xxxx:xxxx::xxxx:x W", "ip=2001:xxx:x:x:xxxx:xxxx:xxxx:xxxx"),
    "address": ("mail W.W (at) W.aaa", "W [at] W [dot] aaa", "W W(at)W.aa W", "contact W_00 [at] W.aaa"),
}
PUBLIC_SHAPES = {
    "number": ("W 0000-00-00 W", "W 0000-00-00 00", "isbn 000-0-00-000000-0", "W 0000-0000 W", "W 000 000 000 W", "W 00.000.000 W", "order 00000000", "W 00000000 W", "W 00.00.0000 W", "total 0 000 000", "W 0000000000000000 W", "page 0000 - 0000"),
    "secret": ('W "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx" W', "commit xxxxxxxxxxxxxxxxxxxx", "sha xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx", "W xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx W", "file W_W_00000", "W W-W-0000 W", "W W/W/W000", "W 0000000000000000 W", "W WW00W W",
               "W password W W", "W secret W W", "W token W, W", "W password is W W", "W pass 0 W", "W token 00 W", "W " + "W/" * 30 + "W000 W", "W " + "W_" * 40 + "00 W", "W " + "-" * 150 + "0 W",
               "W_W_W_0 W", "W W-W-W-00 W", "W W_W_xxxxxxxx W", "md5 xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx", "W xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx W", "W " + "x" * 64 + " W", "version 0.00.0-W-W0", "call W_W_0 W", "contact W-W_00", "mail W/W_000"),
    "account": ("W AA00 0000 0000 0000 W", "W AA00 AAAA AAAA W", "serial AA00AAAA0000AAAA", "W AA00 AA00 AA00 AA00 W", "key AA00 0000 AAAA 0000 00", "part AA0000000000 W"),
    "machine": ("W 00:00:00 W", "at 0:00:00", "W xx:xx:xx:xx:xx:xx W", "W a::a W", "W 0:0:0 W", "W :: W", "mac xx:xx:xx:xx:xx:xx", "W ::: W"),
    "address": ("W W (at) W. W", "look (at) W.W", "meeting (at) W.W", "W is (at) W.W W"),
}


#: Sentences to set the limits on, in the same notation. The trees are not fitted on these.
PRIVATE_SENTENCES = {
    "number": ("Ring Jo on 000-000-0000 after six.", "My number's (000) 000-0000, ask for W.", "W W, 000-00-0000, born in W", "Her cell is 000 000 0000 now", "W: 000.000.0000", "You can text 00000 000000 any day"),
    "secret": ("export W_TOKEN=ghp_" + "*" * 36, "we leaked " + "*" * 32 + " to W", "Log in with password W0000 please", "curl -H 'Bearer " + "*" * 60 + "'", "set W_KEY to AAAA0AA00AA0AAAA0AA0", "the new passphrase is: W-W-W", "use key pk_W_" + "*" * 24 + ", said W"),
    "address": ("Write to W.W [at] W [dot] aaa soon", "W_W(at)W.aa is mine", "ask W (at) W.aaa"),
    "account": ("Send the rent to AA## 0000 0000 0000 0000 00, thanks", "(AA##AAAA00000000000000)", "W W, AA## 0000 0000 0000 0000, W bank"),
    "machine": ("She connected from 2001:xxxx:xxx::xxxx:x at noon", "[xxxx:xxxx:x:x:xxxx:xxxx:xxxx:xxxx]", "W, fe80::xxxx:xxxx:xxxx:xxxx, W"),
}
PUBLIC_SENTENCES = {
    "number": ("It sold 0 000 000 copies by 0000.", "between 0000-00-00 and 0000-00-00", "see ISBN 000-0-0000-0000-0 for more", "the years 0000 - 0000 were W", "W, 00.00.0000, W", "about 00 000 000 people live there"),
    "secret": ("merged as xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx today", "the checksum was " + "x" * 64, "open W/W_W/W-00 first", "job xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx failed", "you forgot the password again, W", "a token of W for W", "the W-W-W-0000 model", "call W_W_W_00 twice"),
    "address": ("W looked (at) W. Then W", "meet W (at) W.W W"),
    "account": ("The part AA00 0000 0000 fits W", "Enter AA00 AA00 AA00 AA00 to start", "model AA00AAAA0000, W"),
    "machine": ("It starts at 00:00:00 sharp", "device xx:xx:xx:xx:xx:xx was found", "a ratio of 0:0:0", "W a::a W"),
}


def _example(shape: str, draw: random.Random) -> str:
    """A text of this shape. Within words, x and a single a stand for themselves."""
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    marks = {"0": digits, "x": digits + "abcdef", "A": letters.upper(), "a": letters, "*": letters + letters.upper() + digits}

    def drawn(mark: re.Match) -> str:
        if mark[0] == "W":
            return "".join(draw.choices(letters, k=draw.randint(3, 9)))
        return "".join(draw.choices(marks[mark[0][0]], k=len(mark[0])))

    text = re.sub(r"[0A*]|(?<![a-wyz])x|W(?![a-z])|aa+|(?<=[0Aa])a", drawn, shape)
    return re.sub("([A-Z]{2})##([A-Z0-9 ]*[A-Z0-9])", lambda m: f"{m[1]}{98 - _account_value(f'{m[1]}00{m[2]}') % 97:02}{m[2]}", text)


def _examples(public: dict, private: dict, count: int, draw: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the spans proposed in ``count`` texts of each shape."""
    rows = []
    for label, shapes in enumerate((public, private)):
        for kind, shape in ((kind, shape) for kind, many in shapes.items() for shape in many):
            for text in (_example(shape, draw) for _ in range(count)):
                rows += [(features(text, span), label) for span in candidates(text) if KINDS[span.order] == kind]
    return tuple(np.array(column, float) for column in zip(*rows))


class SpanModel(NamedTuple):
    """Boosted trees and, for each generator, the chance from which a span is redacted."""

    trees: BoostedTrees
    limits: dict[int, float]

    def spans(self, text: str) -> list[Span]:
        """Base spans and the likeliest of the proposed ones that overlap no other.

        An account may hold base spans, as its digits can look like a card number."""
        if not _ANY.search(text) and not _may_name_credential(text):
            return []
        found = base_spans(text)
        proposed = candidates(text)
        if proposed:
            chances = self.trees.chances(np.array([features(text, span) for span in proposed], float))
            taken = np.zeros(len(text) + 1, np.int8)
            for span in found:
                taken[span.start : span.end] = 1
            for chance, span in sorted(zip(-chances, proposed)):
                if -chance >= self.limits[span.order] and taken[span.start : span.end].max() <= (span.order == ACCOUNT):
                    taken[span.start : span.end] = 2
                    found.append(span)
        return sorted(found)


@cache
def span_model(examples: int = 100, precision: float = 0.98, seed: int = 7) -> SpanModel:
    """Trees fitted on ``examples`` made-up texts of each shape.

    Of the sentences kept for this, a generator's limit selects as many private spans as it can
    while at least ``precision`` of all selected are private. It lies halfway to the next span.
    """
    draw = random.Random(seed)
    trees = BoostedTrees().fit(*_examples(PUBLIC_SHAPES, PRIVATE_SHAPES, examples, draw))
    x, y = _examples(PUBLIC_SENTENCES, PRIVATE_SENTENCES, examples, draw)
    chances, limits = trees.chances(x), {}
    for order in range(len(BASE), len(KINDS)):
        own = x[:, 0] == order
        best = np.argsort(-chances[own], kind="stable")
        private, ranked = y[own][best], np.append(chances[own][best], 0)
        right = private.cumsum() / np.arange(1, len(private) + 1)
        enough = np.flatnonzero((private == 1) & (right >= precision) & (ranked[:-1] > ranked[1:]))
        limits[order] = float(ranked[enough[-1] :][:2].mean()) if len(enough) else 1.1
    return SpanModel(trees, limits)


def personal_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, counts of the usual formats, ``base_sha256`` and ``spans``.

    ``spans`` lists all spans as kind:start:end by start, ``base_sha256`` is the digest of such a
    list of the usual formats alone. Null and empty texts have none. Repeated rows each get a row.
    """

    def find(batch: pa.RecordBatch) -> dict:
        found = [model.spans(text) for text in batch["text"].to_pylist()]
        base = [[span for span in spans if span.order < len(BASE)] for spans in found]
        return {
            "doc_id": batch["doc_id"],
            **{f"n_{kind}": [sum(s.order == i for s in spans) for spans in base] for i, kind in enumerate(BASE)},
            "base_sha256": [sha256(",".join(map(str, spans)).encode()).hexdigest() for spans in base],
            "spans": [",".join(map(str, spans)) for spans in found],
        }

    counts = ", ".join(f"n_{kind} long" for kind in BASE)
    return map_batches(id_and_text(docs), find, f"doc_id long, {counts}, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, one mark stays."""
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += [text[end : span.start], f"[{KINDS[span.order].upper()}]"]
        end = max(end, span.end)
    return "".join([*parts, text[end:]])


def redacted(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; other columns and null texts stay as they are."""
    at = docs.columns.index("text")

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redact(t, model.spans(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)


def run_personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, to redact it before training."""
    return personal_spans(read_table(spark, data_dir, "documents"), span_model())
