"""Personal data in texts: strict patterns, and a conditional random field for the rest.

E-mail and IP addresses, card and phone numbers in their usual notations are
found by patterns and checks. A linear-chain conditional random field then reads
every line and finds what the patterns miss, such as phone numbers without a
country code, addresses with spelled-out signs, access tokens and passwords. It
sees only the shapes of words and a few cue words, is trained from the small
table below, and is decoded by Viterbi for many lines at once.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
# Tags of words: 0 for plain ones, then the kinds, then the parts of an address of several words. "lou dot w at
# mail dot sample dot org" is USER USER_DOT USER AT HOST HOST_DOT END HOST_DOT END; a host with its dots in it is an END.
USER, USER_DOT, AT, HOST, HOST_DOT, END = range(6, 12)
_KIND_OF = (-1, 0, 1, 2, 3, 4, *[0] * 6)
_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LINE = re.compile(r"[^\n]+")

# Made-up lines, with what is personal in them marked as [kind|text].
EXAMPLES = """
You can call me on [phone|555-0142] after six
phone [phone|(030) 555-0177] or write
Her number is [phone|(212) 555-0109] at work
Ring the office at [phone|020 5550 134] today
tel: [phone|555 0191] ext 12
Please phone [phone|(415) 555-0122] and ask
mobile [phone|0170 555 0163] evenings
The line [phone|(017) 555-7713] was busy
write to [email|anna at example dot com] with number 12
mail [email|jo@localhost] for 3 copies
send it to [email|info@intranet] before 10
contact [email|b.lee (at) example.org] in room 4
token = [secret|"9f3c0a7be1d24c5f8a6b7c8d9e0f1a2b3c4d5e6f"] was set
api key: [secret|4f9d8a7c6b5e4f3a2b1c0d9e8f7a6b5c]
password = [secret|"h7Kp2xQ9vL4m"] in the file
secret = [secret|"a1b2c3d4e5f60718293a4b5c6d7e8f9012345678"] here
set token = [secret|"0c1d2e3f4a5b6c7d8e9f0a1b2c3d4e5f6a7b8c9d"] then run
ring [phone|+1 (212) 555-0147] 10.44.0.9 or wait
un. [phone|+1 (415) 555-0168] 120.107.44.9. Then
The list had 473696257 entries in 2019
In 1998 there were 12 of them and 7 more
see page 45 and section 3.2 of the report
order 9807915762804490 was sent on 12 May
It rose from 15.5 to 17.25 percent in 2008
| 12 | 45 | 981 | total | 1038 |
build 20240131 passed 118 tests in 9.3 seconds
the code 0810992847249404 is printed on the box
version 2.0 of the licence applies from 2004
they met at 10:30 on 2021-04-17 in room 204
between 1939 and 1945 about 60 million died
row 2353820953013749 4550997810720808 of the dump
chapter 7 begins with 3 questions and 14 notes
Copyright 2004 and 2011 by the authors
a distance of 12,500 km or 7,767 miles
item 555 costs 12 and item 0134 costs 9
release 812.4.0.1 replaced 700.1.2.9 last week
see 401.12.7.3 in the index and 300.1.1.2 below
write to [email|carol at sample dot org] for details
you can reach me under [email|tim dot berg at mail dot sample dot net] any time
mail [email|office (at) sample (dot) com] or come by
[email|maria at web dot sample dot de] is her address
questions go to [email|k.moss (at) sample.net] please
Contact: [email|peter (at) sample dot org]
his address is [email|lou_w at sample dot com] and hers is not known
password = [secret|"sunnymeadow"] in the file
password: [secret|SunnyMeadow] for the guest account
the password = [secret|quietriver] and nothing else
Password: [secret|correct-horse-battery]
secret = [secret|"WinterGarden"] here
passwd: [secret|lanternfish] was set
login with password: [secret|"tallgrass"] then run
They met at noon and walked to the river, where nothing moved.
We looked at the dot on the map and went home
He pointed at a small dot in the sky. It was gone at once
She arrived at home late, at night, and wrote to her brother.
The password is never stored and the secret was kept for years
a token of thanks, the key to the house and a secret garden
Please enter the password again or ask for a new token
the total = sum of all parts and name = value in the file
Note: this is a list of words: some long, some short
Please call the office or write to the editor and send it to them today
You can phone or mail them at work, or call me after the show
Send the letter to Hamburg. Contact the author, then write to everybody
mobile homes, the phone rang, tel aviv, her number was up
WE WENT TO THE OLD HOUSE AT THE RIVER AND STAYED THERE
STOP!! THE!! PRESS!! NOW!! AND!! CALL,!! EVERYBODY.!! AT!! ONCE!!
The*** river### runs$$$ past%%% our&&& house,### and*** then.$$$ It&&& ends%%%
Der Hund lief über die Straße, und niemand sah ihn kommen.
Elle était à la maison, où les élèves lisaient déjà.
El niño comió una manzana en la estación y después salió
internationally misunderstood counterproductive, notwithstanding characteristically.
ein Unternehmensberatungsgesellschaftsvertrag, der nie unterschrieben wurde
so it is at an end, as he or she or we or they go on
""".strip().splitlines()


def _address_tags(words: list[str]) -> list[int]:
    """The tags of the words of one e-mail address."""
    if len(words) == 1:
        return [1]
    signs = [w.lower().strip("()") for w in words]
    at = signs.index("at")
    user = [USER_DOT if w == "dot" else USER for w in signs[:at]]
    host = [HOST_DOT if w == "dot" else END for w in signs[at + 1:]]
    return [*user, AT, *([HOST, *host[1:]] if len(host) > 1 else host)]


def _tagged(line: str) -> tuple[list[str], list[int]]:
    words, tags = [], []
    for kind, marked, plain in re.findall(r"\[(\w+)\|([^\]]+)\]|([^\[]+)", line):
        found = (marked or plain).split()
        words += found
        tags += _address_tags(found) if kind == "email" else [KINDS.index(kind) + 1 if kind else 0] * len(found)
    return words, tags


_CUES = frozenset("""
api at call com contact dot key mail mobile number org passwd password phone reach ring secret tel to token write
""".split())
# Characters outside ASCII arrive as question marks.
_SHAPES = bytes.maketrans(f"{ascii_lowercase}?{ascii_uppercase}{digits}[{{]}}".encode(), b"a" * 27 + b"A" * 26 + b"0" * 10 + b"(())")
_FEATURES = 1 << 12
_BESIDE = 2  # as many words on each side count for a word's tag


def _bucket(feature: str) -> int:
    code = 7
    for c in feature.encode():
        code = (code * 1000003 + c) % 2147483647
    return code % _FEATURES


@lru_cache(1 << 16)
def _features(shape: str, cue: str) -> tuple[int, ...]:
    """The shape of a word, its shape with runs shortened, its length, and the word if it is a cue."""
    short = re.sub(r"(.)\1+", r"\1", shape)
    mixed = ("0" in shape) + 2 * ("a" in shape.lower())
    return tuple(_bucket(f) for f in (f"s{shape[:12]}", f"r{short[:8]}", f"l{min(len(shape), 40) // 4}{mixed}", f"c{cue}"))


class _Looks(dict):
    """Numbers words by their features, which are kept in a list; number 0 is the edge of a line."""

    def __init__(self) -> None:
        self.features = [(_bucket("edge"),) * 4]
        self._numbers: dict[tuple[bytes, str], int] = {}

    def line(self, words: list[str]) -> list[int]:
        """The numbers of a line's words between two edges, which are tagged as plain words."""
        return [0, *map(self.__getitem__, words), 0]

    def __missing__(self, word: str) -> int:
        shape = word.replace("?", "!").encode("ascii", "replace").translate(_SHAPES)
        cue = word.strip(".,:;!?()[]{}").lower()
        look = shape, cue if cue in _CUES else ""
        number = self._numbers.get(look)
        if number is None:
            number = self._numbers[look] = len(self.features)
            self.features.append(_features(shape.decode(), look[1]))
        self[word] = number
        return number


def _padded(lines: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbered words, a line in each row with edges around it, and each line's length."""
    length = np.array([len(line) for line in lines])
    numbers = np.zeros((len(lines), length.max() + 2 * _BESIDE), np.int32)
    for row, line in zip(numbers, lines, strict=True):
        row[_BESIDE:len(line) + _BESIDE] = line
    return numbers, length


def _carried(x: np.ndarray, ways: np.ndarray) -> np.ndarray:
    """Logarithms of what lines x tags hold after one step over the given ways."""
    top = x.max(axis=1, keepdims=True)
    with np.errstate(divide="ignore"):
        return top + np.log(np.exp(x - top) @ ways)


def _prose(count: int = 300) -> Iterator[tuple[list[str], list[int]]]:
    """Tagged lines of letters without meaning, as only shapes count; a third each hold an address or a password."""
    draw = random.Random(1)
    cues = sorted(_CUES)

    def name() -> str:
        return "a" * draw.randint(2, 11)

    def word() -> str:
        if draw.random() < 0.2:
            plain = draw.choice(["at", "at", "to", "dot", *cues])
        else:
            plain = "a" * min(draw.randint(1, 14), draw.randint(1, 24))
        plain = draw.choice([str, str, str, str, str.capitalize, str.upper])(plain)
        return plain + draw.choice(["", "", "", "", "", "", ",", ".", draw.choice([":", "!!", "###", "***", "?", ".%%%", ",&&&", "$$$"])])

    for i in range(count):
        before, after = ([word() for _ in range(draw.randint(0, 7))] for _ in range(2))
        lead, found, tags = [], [], []
        if i % 3 == 0:
            at, dot = draw.choice([("at", "dot"), ("at", "dot"), ("(at)", "(dot)"), ("(at)", "dot")])
            host = [name(), *(part for _ in range(draw.choice([1, 1, 2])) for part in (dot, draw.choice(["com", "org", "aaa", "aa"])))]
            user = [name(), *draw.choice([[], [dot, name()]])]
            form = draw.random()
            if form < 0.2:
                user, at, host = [f"{name()}@{name()}"], "", []
            elif form < 0.4:
                user, host = ["".join(user).replace(dot, ".")], ["".join(host).replace(dot, ".")]
                at = "(at)"
            found = [part for part in (*user, at, *host) if part]
            tags = _address_tags(found)
            found[-1] += draw.choice(["", "", ".", ","])
        elif i % 3 == 1:
            secret = draw.choice([name() + "aaa", name().capitalize() + name().capitalize(), f"{name()}-{name()}"])
            key = draw.choice(["password", "Password", "passwd"])
            lead = draw.choice([[key, "="], [f"{key}:"], [key, ":"]])
            found, tags = [draw.choice([secret, f'"{secret}"'])], [KINDS.index("secret") + 1]
        elif draw.random() < 0.3:
            after = draw.choices(after[:3] or ["a"], k=8)  # prose that repeats itself
        yield [*before, *lead, *found, *after], [0] * len(before + lead) + tags + [0] * len(after)


@cache
def trained() -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and of tag pairs that maximise the likelihood of the examples."""
    lines, tags = zip(*map(_tagged, EXAMPLES), *_prose(), strict=True)
    looks, width = _Looks(), 2 * _BESIDE + 1
    numbers, length = _padded([looks.line(line) for line in lines])
    n, steps = len(numbers), length.max()
    table = np.array(looks.features)
    places = [numbers[:, i:steps + i] for i in range(width)]
    k = len(_KIND_OF)
    gold, inside = np.zeros((n, steps), int), np.arange(steps) < length[:, None]
    for row, line in zip(gold, tags, strict=True):
        row[1:len(line) + 1] = line
    words, moves = np.zeros((width, _FEATURES, k)), np.zeros((k, k))
    seen, seen_moves = np.full_like(words, 1e-6), np.full_like(moves, 1e-6)
    # An address is only made of parts that follow each other in the examples.
    allowed = np.ones((k, k), bool)
    allowed[USER:], allowed[:, USER:] = False, False
    allowed[gold[:, :-1][inside[:, 1:]], gold[:, 1:][inside[:, 1:]]] = True
    moves[~allowed] = -1e4
    for _ in range(100):
        score = sum(part[table].sum(axis=1)[at] for part, at in zip(words, places, strict=True))
        forward, backward, ways = score.copy(), np.zeros_like(score), np.exp(moves)
        for t in range(1, steps):
            forward[:, t] += _carried(forward[:, t - 1], ways)
            back = _carried(score[:, steps - t] + backward[:, steps - t], ways.T)
            backward[:, steps - t - 1] = np.where(inside[:, steps - t, None], back, 0)
        total = np.logaddexp.reduce(forward[np.arange(n), length - 1], axis=1)[:, None, None]
        error = np.eye(k)[gold] - np.exp(np.minimum(forward + backward - total, 0))
        error[~inside] = 0
        slope = np.zeros_like(words)
        for part, at in zip(slope, places, strict=True):
            by_number = np.stack([np.bincount(at.ravel(), error[:, :, tag].ravel(), len(table)) for tag in range(k)], axis=1)
            np.add.at(part, table, by_number[:, None, :])
        top = forward[:, :-1].max(axis=2, keepdims=True)
        after = np.minimum((score + backward)[:, 1:] - total + top, 300)[inside[:, 1:]]
        pairs = ways * (np.exp(forward[:, :-1] - top)[inside[:, 1:]].T @ np.exp(after))
        follows = np.zeros_like(moves)
        np.add.at(follows, (gold[:, :-1][inside[:, 1:]], gold[:, 1:][inside[:, 1:]]), 1)
        slope -= 0.02 * words
        follows -= pairs + 0.02 * moves
        follows[~allowed] = 0
        # Each weight has its own step, smaller the more it has been moved.
        seen += slope ** 2
        seen_moves += follows ** 2
        words += 0.3 * slope / np.sqrt(seen)
        moves += 0.3 * follows / np.sqrt(seen_moves)
    # Edges are always plain, and signs are only what spells them.
    words[_BESIDE, _bucket("edge"), 1:] = -1e4
    for tag, sign in ((USER_DOT, "dot"), (AT, "at"), (HOST_DOT, "dot")):
        words[_BESIDE, [_bucket(f"c{cue}") for cue in {"", *_CUES} - {sign}], tag] = -1e4
    return words, moves


def viterbi(lines: list[list[int]], scores: np.ndarray, moves: np.ndarray, cells: int = 1 << 18) -> list[np.ndarray]:
    """The likeliest tags of each line of numbered words; lines of like length are decoded together.

    ``scores`` holds what a word adds to the tags of the words around it: places x numbers x tags.
    """
    out: list[np.ndarray] = [np.zeros(0, int)] * len(lines)
    order = sorted((i for i, line in enumerate(lines) if line), key=lambda i: len(lines[i]), reverse=True)
    first = 0
    while first < len(order):
        chosen = order[first:first + max(1, cells // len(lines[order[first]]))]
        first += len(chosen)
        numbers, length = _padded([lines[i] for i in chosen])
        steps = length[0]
        score = sum(scores[i][numbers[:, i:steps + i].T] for i in range(len(scores))).transpose(0, 2, 1).copy()
        for t in range(1, steps):
            score[t] += (score[t - 1, :, None] + moves[:, :, None]).max(axis=0)
        last = score[length - 1, :, np.arange(len(chosen))].argmax(axis=1)
        tags = np.zeros((steps, len(chosen)), np.int8)
        tags[-1] = last
        for t in range(steps - 2, -1, -1):
            tags[t] = np.where(length - 1 == t, last, (score[t] + moves[:, tags[t + 1]]).argmax(axis=0))
        for row, i in enumerate(chosen):
            out[i] = tags[:length[row], row]
    return out


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything the patterns find, in order."""
    found, last = [], 0
    if "@" in text:
        for m in _AT.finditer(text):
            # The name before the sign: as far back as its characters go.
            at = start = m.start()
            while start > last and _LOCAL.match(text[start - 1]):
                start -= 1
            if start < at:
                found.append((start, 0, last := m.end()))
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := re.sub(r"[ -]", "", m[0])) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _undecided(lines: list[list[int]], scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Whether anything but plain words can be likeliest in each line of numbered words.

    No tags are lost: each word's lead over a plain one is counted with the best moves to and from its tag.
    An address needs an at sign between two words, and is longer only if a dot is two words away from the sign.
    """
    numbers = np.fromiter(chain.from_iterable(lines), np.int32)
    around = np.pad(numbers, _BESIDE)
    lead = (scores - scores[:, :, :1]).astype(np.float32)
    lead[_BESIDE] += moves.max(axis=0) - moves[0, 0] + max(0, (moves[1:, 0] - moves[0, 0]).max())

    def leads(at: np.ndarray, tag: int) -> np.ndarray:
        return sum(part[around[at + i], tag] for i, part in enumerate(lead))

    one_word = np.ascontiguousarray(lead[:, :, 1:USER])
    found = (sum(part[around[i:i + len(numbers)]] for i, part in enumerate(one_word)) > 0).any(axis=1)
    sign = np.flatnonzero((lead[_BESIDE, :, AT] > -5000)[numbers])
    dot = lead[_BESIDE, :, HOST_DOT] > -5000
    found[sign] |= (leads(sign - 1, USER) + leads(sign, AT) + leads(sign + 1, END) > 0) | dot[around[sign]] | dot[around[sign + 2 * _BESIDE]]
    return np.logical_or.reduceat(found, np.cumsum([0, *map(len, lines[:-1])]))


def _tag_lines(lines: list[str], words: np.ndarray, moves: np.ndarray) -> list[np.ndarray]:
    """The tag of every word of each line; no tags for a line of plain words."""
    if not lines:
        return []
    looks = _Looks()
    numbered = [looks.line(line.split()) for line in lines]
    table = np.array(looks.features)
    scores = np.stack([part[table].sum(axis=1) for part in words])
    open_lines = [line if kept else [] for line, kept in zip(numbered, _undecided(numbered, scores, moves), strict=True)]
    return [tags[1:-1] for tags in viterbi(open_lines, scores, moves)]


def _all_lines(texts: list[str | None], characters: int = 1 << 22) -> Iterator[list[tuple[int, int, str]]]:
    """The lines of all texts, with the text's number and the line's start, in lists of so many characters or a little more."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for m in _LINE.finditer(text or ""):
            held.append((i, m.start(), m[0]))
            size += len(m[0])
            if size >= characters:
                yield held
                held, size = [], 0
    yield held


def find_spans(texts: list[str | None], model: tuple[np.ndarray, np.ndarray] | None = None) -> list[list[tuple[int, int, int, bool]]]:
    """(start, kind, end, by pattern) of the personal data in each text; none in a NULL or empty one."""
    words, moves = model or trained()
    base = [pattern_spans(text or "") for text in texts]
    out = [[(*span, True) for span in found] for found in base]
    for lines in _all_lines(texts):
        for (i, start, line), tags in zip(lines, _tag_lines([line for _, _, line in lines], words, moves), strict=True):
            if not tags.any():
                continue
            run, before = None, 0  # the span that the word before belongs to, and that word's tag
            for m, tag in zip(re.finditer(r"\S+", line), tags.tolist(), strict=True):
                a, b, kind = start + m.start(), start + m.end(), _KIND_OF[tag]
                if not tag or any(a < stop and first < b for first, _, stop in base[i]):
                    run = None
                elif run and run[1] == kind and (tag > USER or before == USER_DOT or 1 < tag == before):
                    run = out[i][-1] = (run[0], kind, b, False)
                else:
                    run = (a, kind, b, False)
                    out[i].append(run)
                before = tag
    return [sorted(spans) for spans in out]


def spans(text: Column) -> Column:
    """Personal data in a text: an array of kind, start, end (code points) and whether a pattern found it."""
    model = trained()

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))
        return pa.array([[(KINDS[k], a, b, p) for a, k, b, p in row] for row in find_spans(texts.to_pylist(), model)], kind)
    return found(text)


def redact(text: Column) -> Column:
    """The text with each piece of personal data replaced by its kind in brackets; NULL stays NULL."""
    model = trained()

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        out = []
        for row, found in zip(rows, find_spans(rows, model), strict=True):
            parts, last = [], 0
            for start, kind, end, _ in found:
                if start >= last:
                    parts += [row[last:start], f"[{KINDS[kind]}]"]
                last = max(last, end)
            out.append(row if not found else "".join([*parts, row[last:]]))
        return pa.array(out, pa.string())
    return masked(text)
