"""A linear-chain conditional random field that tags the tokens of a text as the
begin or inside of a secret, or as outside of one.

Every token of a text is tagged.  Its features are its own shape, the two words
before and the one after it, the marks around it, and what kind of text it is in.
All but the last depend on one word or one run of marks, so their scores are
computed once for each distinct piece.

Most tokens are ordinary words.  Where a token is outside whatever its neighbours
are, the chain is cut; the Viterbi algorithm decodes the parts between these cuts,
with the same result as for the whole text.
"""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache

import numpy as np

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
#: What stands between tokens.
BETWEEN = re.compile(r"""([\s"'`<>()\[\]{},;:=]+)""")
#: Tokens on each side of an example's middle one, and those of them that are tagged.
AROUND = 5
TAGGED = slice(2, 2 * AROUND)
FORBIDDEN = -1e4
#: Distinct pieces whose scores a task keeps.
KEPT_PIECES = 300_000

#: Where a word can stand beside a token.
PLACES = ("-2", "-1", "+1")
LETTERS = "abcdefghijklmnopqrstuvwxyz"
NAMES = ("password", "passwd", "pwd", "passphrase", "secret", "token", "key", "credential")
LAST_NAME = re.compile(r"[^\W\d_]+")
HEX = re.compile("[0-9a-f]+")

Shape = tuple[str, int, bool]


class _Classes(dict):
    """Each character's class: vowels and consonants of either case, digits, marks."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        base = unicodedata.normalize("NFD", c)[0]
        if base.isascii() and base.isalpha():
            found = "v" if base.lower() in "aeiouy" else "c"
            found = found.upper() if c.isupper() else found
        else:
            found = "0" if c in "0123456789" else c if c == "." else "+" if c in "+/_-" else "!" if c.isascii() else "x"
        self[code] = found
        return found


CLASSES = _Classes()


def word_shape(word: str) -> Shape:
    """The classes of a word's characters and, if it has digits, how many different characters
    there are and whether it is a hexadecimal number.  Ordinary words share few shapes."""
    classes = word.translate(CLASSES)
    return (classes, len(set(word)), HEX.fullmatch(word) is not None) if "0" in classes else (classes, 0, False)


def shape_features(shape: Shape) -> list[str]:
    classes, different, is_hex = shape
    if not classes:
        return ["empty"]
    size = len(classes)
    kinds = "".join(name for name, of in (("a", "vc"), ("A", "VC"), ("0", "0"), ("+", "+"), ("!", "!"), ("x", "x")) if any(c in classes for c in of))
    turns = len(re.findall(r"(?<=0)[^0]|(?<=[^0])0", classes))
    return [
        "bias",
        f"kinds={kinds}",
        f"length={min(size // 4, 10)}",
        f"kinds={kinds} length={min(size // 8, 4)}",
        f"different={min(different // 3, 8)}",
        f"turns={min(4, 10 * turns // size)}",
        f"vowels={5 * (classes.count('v') + classes.count('V')) // size}",
        f"consonants={min(7, max(map(len, re.findall('[cC]+', classes)), default=0))}",
        "hex" if is_hex else "not hex",
    ]


def name_in(word: str) -> str:
    """What a word is called when it stands beside another: its last letters, lower-cased."""
    if word.isalpha():
        return word.lower()
    found = LAST_NAME.findall(word[-40:])
    return found[-1].lower() if found else "0" if word else ""


def word_features(word: str) -> tuple[list[str], ...]:
    """A word's features for itself, the second and the first word after it, and the one before."""
    own = [*shape_features(word_shape(word)), f"start={word[:4]}", f"is={word.lower()}"]
    return own, *([f"{place}={name_in(word)}"] if word else [] for place in PLACES)


def mark_features(marks: str) -> tuple[list[str], ...]:
    """The features of what stands between two words, for the later and the earlier one."""
    short = [re.sub(r"\s+", " ", part) for part in (marks[-4:], marks[:4])]
    return ([f"<{short[0]}"], [f">{short[1]}"]) if marks else ([], [])


def text_features(text: str, words: int) -> list[str]:
    """What kind of text the tokens are in: its length, and how much it looks like settings."""
    return [f"text={len(text).bit_length() // 2}", f"equals={min(3, 50 * text.count('=') // words)}"]


class Rows(dict):
    """A row of numbers for each distinct key, computed once."""

    def __init__(self, compute: Callable, width: int, kind: type = float):
        super().__init__()
        self.compute = compute
        self.rows = np.zeros((1024, width), kind)

    def __missing__(self, key) -> int:
        row = self.compute(key)
        k = len(self)
        if k == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[k] = row
        self[key] = k
        return k

    def of(self, keys: list) -> np.ndarray:
        if len(self) > KEPT_PIECES:
            self.clear()
        places = np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))
        return self.rows[places]


class Scorer:
    """The scores of all tokens of a text, added up from those of distinct pieces."""

    def __init__(self, features: dict[str, int], weights: np.ndarray):
        self.features = features
        self.weights = np.vstack([weights, np.zeros(3)])  # the last row is for unknown features
        names = sorted({f[3:] for f in features if f.startswith(tuple(f"{p}=" for p in PLACES))})
        self.names = {name: k for k, name in enumerate(names)}
        self.beside = np.array([[self.weights[features.get(f"{p}={name}", -1)] for p in PLACES] for name in [*names, None]])
        self.shapes = Rows(lambda shape: self.total(shape_features(shape)), 3)
        self.words = Rows(self._places, 4, int)
        self.marks = Rows(lambda marks: np.concatenate([self.total(f) for f in mark_features(marks)]), 6)

    def total(self, features: list[str]) -> np.ndarray:
        return self.weights[[self.features.get(f, -1) for f in features]].sum(axis=0)

    def _places(self, word: str) -> tuple[int, int, int, int]:
        """Where the scores of a word's shape, start, whole and name are."""
        find = self.features.get
        return self.shapes[word_shape(word)], find("start=" + word[:4], -1), find("is=" + word.lower(), -1), self.names.get(name_in(word), -1)

    def __call__(self, text: str, words: list[str], marks: list[str]) -> np.ndarray:
        if len(self.shapes) > KEPT_PIECES:
            self.shapes.clear()
            self.words.clear()
        shape, start, whole, name = self.words.of(words).T
        score = self.shapes.rows[shape] + self.weights[start] + self.weights[whole] + self.total(text_features(text, len(words)))
        beside, by_marks = self.beside[name], self.marks.of(marks)
        score[2:] += beside[:-2, 0]
        score[1:] += beside[:-1, 1] + by_marks[:, :3]
        score[:-1] += beside[1:, 2] + by_marks[:, 3:]
        return score


@dataclass
class SecretTagger:
    """Weights of each feature and of each step from tag to tag."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray
    _scorer: Scorer | None = field(default=None, init=False, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_scorer": None}

    def scores(self, text: str, words: list[str], marks: list[str]) -> np.ndarray:
        """Each token's score for each tag."""
        if self._scorer is None:
            self._scorer = Scorer(self.features, self.weights)
        return self._scorer(text, words, marks)

    def may_be_secret(self, score: np.ndarray) -> np.ndarray:
        """Which tokens are not outside whatever the tags of their neighbours are.

        For all others, a change of the tag to outside (and of an inside after it
        to a begin) makes any chain of tags better.
        """
        steps = self.steps
        following = np.append(score[1:, BEGIN] - score[1:, INSIDE], 0)
        out = np.zeros(len(score), bool)
        for tag in (BEGIN, INSIDE):
            before = min(steps[a, OUTSIDE] - steps[a, tag] for a in range(3) if steps[a, tag] > FORBIDDEN)
            after = min(steps[OUTSIDE, b] - steps[tag, b] for b in (OUTSIDE, BEGIN))
            inside = steps[OUTSIDE, BEGIN] - steps[tag, INSIDE] + (steps[BEGIN] - steps[INSIDE]).min()
            out |= score[:, OUTSIDE] - score[:, tag] + before + np.minimum(after, inside + following) <= 0
        return out

    def tags(self, score: np.ndarray) -> list[int]:
        """The most probable tags of a chain between outside tokens, by the Viterbi algorithm."""
        best, back = score[0] + self.steps[OUTSIDE], []
        for row in score[1:]:
            ways = best[:, None] + self.steps
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        tag = int((best + self.steps[:, OUTSIDE]).argmax())
        out = [tag]
        for way in reversed(back):
            out.append(tag := int(way[tag]))
        return out[::-1]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of the secrets that the tags mark in a text."""
        if not self.features:
            return []
        words, marks = tokens(text)
        score = self.scores(text, words, marks)
        unclear = self.may_be_secret(score)
        # One unclear token between outside ones needs no decoding, only a comparison.
        steps = self.steps
        gain = score[:, BEGIN] - score[:, OUTSIDE] + steps[OUTSIDE, BEGIN] + steps[BEGIN, OUTSIDE] - 2 * steps[OUTSIDE, OUTSIDE]
        beside = np.convolve(unclear, [1, 0, 1])[1:-1] > 0
        unclear = np.flatnonzero(unclear & (beside | (gain > 0)))
        parts = np.split(unclear, np.flatnonzero(np.diff(unclear) > 1) + 1) if len(unclear) else []
        tagged = [(k, tag) for part in parts for k, tag in zip(part.tolist(), self.tags(score[part]), strict=True) if tag != OUTSIDE]
        starts = token_starts(words, marks) if tagged else None
        out: list[tuple[int, int]] = []
        for k, tag in tagged:
            # A full stop belongs to the sentence.
            start, end = int(starts[k]), int(starts[k]) + len(words[k].rstrip("."))
            if tag == BEGIN:
                out.append((start, end))
            else:
                out[-1] = out[-1][0], end
        return [s for s in out if s[0] < s[1]]


def tokens(text: str) -> tuple[list[str], list[str]]:
    """The tokens of a text, and what stands between them."""
    pieces = BETWEEN.split(text)
    return pieces[::2], pieces[1::2]


def token_starts(words: list[str], marks: list[str]) -> np.ndarray:
    """Where each token starts in the text."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    sizes[:-1] += np.fromiter(map(len, marks), np.int64, len(marks))
    return np.cumsum(sizes) - sizes


Example = tuple[list[str], list[str], list[int]]  # words, marks before each and after the last, tags


def variants(example: Example, rnd: random.Random) -> list[Example]:
    """An example of a secret, with other values and names in its place.

    A corpus mostly shows keys of letters and digits.  The variants teach values of
    letters only, with special characters, of joined words and of several parts.  An
    ordinary word in the same place is no secret.  The first two are keys that their shape
    alone gives away.
    """
    words, marks, tags = example
    end = next((k for k in range(AROUND + 1, len(tags)) if tags[k] != INSIDE), len(tags))
    ordinary = [w for w in words[:AROUND] + words[end:] if w.isalpha() and 2 < len(w) < 13 and w.lower() not in NAMES] or ["value"]

    def code(characters: str, least: int, most: int) -> str:
        return "".join(rnd.choices(characters, k=rnd.randint(least, most)))

    mixed = LETTERS + LETTERS.upper() + "0123456789"
    special = list(code(mixed, 7, 14))
    for _ in range(rnd.randint(1, 3)):
        special.insert(rnd.randint(1, len(special)), rnd.choice("@!#$%^&*?-_+"))
    joined = rnd.choice(["", "-", "_"]).join(rnd.choices(ordinary, k=rnd.randint(3, 5)))
    parts = [code(mixed, 8, 16) for _ in range(2)]
    values = [[code(mixed, 20, 44)], [code(LETTERS, 12, 32)], [code(LETTERS + LETTERS.upper(), 10, 32)], ["".join(special)], parts, [joined], [rnd.choice(ordinary)], [rnd.choice(ordinary)]]
    out = [example]
    for k, value in enumerate(values):
        named = [rnd.choice(NAMES)] + (["is"] if rnd.random() < 0.5 else [])
        sign = " " if len(named) > 1 else rnd.choice([" = ", "=", ": ", ' = "', ': "'])
        before = AROUND - len(named)
        kinds = [OUTSIDE] if k >= len(values) - 2 else [BEGIN] + [INSIDE] * (len(value) - 1)
        new_words = [*words[:before], *named, *value, *words[end:]]
        new_marks = [*marks[: before + 1], *[" "] * (len(named) - 1), sign, *[":"] * (len(value) - 1), '"' + marks[end] if '"' in sign else marks[end], *marks[end + 1 :]]
        new_tags = [*tags[:before], *[OUTSIDE] * len(named), *kinds, *tags[end:]]
        size = len(words)
        more = max(0, size - len(new_words))
        out.append(((new_words + [""] * more)[:size], (new_marks + [""] * more)[: size + 1], (new_tags + [OUTSIDE] * more)[:size]))
    return out


def example_features(example: Example, of_text: list[str], alone: bool = False) -> list[list[str]]:
    """The features of each tagged token of an example; ``alone`` leaves out what is around it."""
    by_word, by_marks = [_word(w) for w in example[0]], [mark_features(m) for m in example[1]]
    out = []
    for k in range(TAGGED.start, TAGGED.stop):
        around = by_word[k - 2][1] + by_word[k - 1][2] + by_word[k + 1][3] + by_marks[k][0] + by_marks[k + 1][1]
        out.append(by_word[k][0] + of_text + ([] if alone else around))
    return out


_word = cache(word_features)


def learn_tags(chains: list[list[list[str]]], tags: list[list[int]], rounds: int, batch: int = 64) -> SecretTagger:
    """Fit the field to chains of equal length, given as features of their tokens."""
    seen = Counter(f for chain in chains for token in chain for f in token)
    # The last weight stays zero; it fills up tokens with fewer features.
    names = {f: k for k, f in enumerate(sorted(f for f, n in seen.items() if n >= 3))}
    none, most = len(names), max(len(token) for chain in chains for token in chain)
    used = np.array([[([names.get(f, none) for f in token] + [none] * most)[:most] for token in chain] for chain in chains])
    truth = np.eye(3)[np.array(tags)]
    weights, steps = np.zeros((none + 1, 3)), np.zeros((3, 3))
    steps[OUTSIDE, INSIDE] = FORBIDDEN  # a secret starts with its begin
    squares, step_squares = np.full_like(weights, 1e-2), np.full((3, 3), 1e-2)
    random_order = np.random.default_rng(5)
    for _ in range(rounds):
        order = random_order.permutation(len(used))
        for chosen in np.split(order, range(batch, len(order), batch)):
            expected, walked = _expected(weights[used[chosen]].sum(axis=2), steps)
            outside = np.broadcast_to(np.eye(3)[OUTSIDE], (len(chosen), 1, 3))
            walk = np.concatenate([outside, truth[chosen], outside], axis=1)
            walked -= np.einsum("nka,nkb->ab", walk[:, :-1], walk[:, 1:])
            walked[OUTSIDE, INSIDE] = 0
            step_squares += walked**2
            steps -= 0.1 * walked / np.sqrt(step_squares)
            off = np.repeat((expected - truth[chosen]).reshape(-1, 3), most, axis=0)
            at = used[chosen].ravel()
            slope = np.stack([np.bincount(at, off[:, t], none + 1) for t in range(3)], axis=1) + 1e-3 * weights
            slope[none] = 0
            squares += slope**2
            weights -= 0.1 * slope / np.sqrt(squares)
    return SecretTagger(names, weights[:none], steps)


def _expected(score: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag of each token, and the expected number of each step in all
    chains, by the forward-backward algorithm.  Chains lie between outside tags."""
    n = score.shape[1]
    ahead, behind = np.zeros_like(score), np.zeros_like(score)
    ahead[:, 0] = score[:, 0] + steps[OUTSIDE]
    for k in range(1, n):
        ahead[:, k] = np.logaddexp.reduce(ahead[:, k - 1, :, None] + steps, axis=1) + score[:, k]
    behind[:, -1] = steps[:, OUTSIDE]
    for k in range(n - 2, -1, -1):
        behind[:, k] = np.logaddexp.reduce(steps + (score[:, k + 1] + behind[:, k + 1])[:, None], axis=2)
    total = np.logaddexp.reduce(ahead[:, -1] + behind[:, -1], axis=1)
    tags = np.exp(ahead + behind - total[:, None, None])
    walked = np.exp(ahead[:, :-1, :, None] + steps + (score[:, 1:] + behind[:, 1:])[:, :, None] - total[:, None, None, None]).sum(axis=(0, 1))
    walked[OUTSIDE] += tags[:, 0].sum(axis=0)
    walked[:, OUTSIDE] += tags[:, -1].sum(axis=0)
    return tags, walked
