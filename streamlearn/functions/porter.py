"""The Porter (1980) suffix-stripping stemmer, steps 1a to 5b.

A small per-word helper: the Spark side decides which words to stem and
calls :func:`stem` through an Arrow-batched pandas UDF with a per-process
cache, so each distinct word is stemmed once per Python worker.

Letters other than a, e, i, o, u count as consonants, except that ``y``
after a consonant is a vowel; digits and underscores are consonants.
Words of one or two characters are returned unchanged.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiou")


def _consonants(word: str) -> list[bool]:
    """For each letter whether it is a consonant."""
    found: list[bool] = []
    for ch in word:
        found.append(not found or not found[-1] if ch == "y" else ch not in _VOWELS)
    return found


def _is_consonant(word: str, i: int) -> bool:
    if word[i] != "y":
        return word[i] not in _VOWELS
    before = i
    while before and word[before - 1] == "y":
        before -= 1
    # the letters of a run of y alternate, from what stands before the run
    first = before == 0 or word[before - 1] in _VOWELS
    return first == ((i - before) % 2 == 0)


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    flags = _consonants(stem)
    return sum(here and not before for before, here in zip(flags, flags[1:]))


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _ends_double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1)


def _ends_cvc(word: str) -> bool:
    """*o: ends consonant-vowel-consonant, the last not w, x or y."""
    if len(word) < 3:
        return False
    n = len(word)
    return (_is_consonant(word, n - 3) and not _is_consonant(word, n - 2)
            and _is_consonant(word, n - 1) and word[-1] not in "wxy")


def _replace_longest(word: str, rules, condition):
    """Apply the rule with the longest matching suffix, if its condition holds.

    Returns (new_word, matched). Only the longest match is considered.
    """
    for suffix, replacement in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            if condition(stem, suffix):
                return stem + replacement, True
            return word, True
    return word, False


# Suffix rules per step, as (suffix, replacement), in the order the 1980
# paper lists them; lookups pick the longest suffix that matches.
_STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
_STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]
_STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _by_length(rules):
    return sorted(rules, key=lambda r: -len(r[0]))


_STEP2_SORTED = _by_length(_STEP2)
_STEP3_SORTED = _by_length(_STEP3)
_STEP4_SORTED = _by_length([(s, "") for s in _STEP4])


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            w = stem
            if w.endswith(("at", "bl", "iz")):
                return w + "e"
            if _ends_double_consonant(w) and w[-1] not in "lsz":
                return w[:-1]
            if _measure(w) == 1 and _ends_cvc(w):
                return w + "e"
            return w
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _step2(w: str) -> str:
    return _replace_longest(w, _STEP2_SORTED, lambda stem, _: _measure(stem) > 0)[0]


def _step3(w: str) -> str:
    return _replace_longest(w, _STEP3_SORTED, lambda stem, _: _measure(stem) > 0)[0]


def _step4_condition(stem: str, suffix: str) -> bool:
    if _measure(stem) <= 1:
        return False
    if suffix == "ion":
        return stem.endswith(("s", "t"))
    return True


def _step4(w: str) -> str:
    return _replace_longest(w, _STEP4_SORTED, _step4_condition)[0]


def _step5a(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            return stem
    return w


def _step5b(w: str) -> str:
    if _measure(w) > 1 and _ends_double_consonant(w) and w.endswith("l"):
        return w[:-1]
    return w


def stem(word: str) -> str:
    """Porter stem of one lower-case word."""
    if word is None or len(word) <= 2:
        return word
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _step2(w)
    w = _step3(w)
    w = _step4(w)
    w = _step5a(w)
    w = _step5b(w)
    return w
