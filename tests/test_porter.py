import pytest

from streamlearn.functions.porter import stem

# Words and their Porter (1980) stems after all steps.
CASES = [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "ti"), ("caress", "caress"), ("cats", "cat"),
    ("feed", "feed"), ("agreed", "agre"), ("plastered", "plaster"), ("bled", "bled"), ("motoring", "motor"),
    ("sing", "sing"), ("hopping", "hop"), ("tanned", "tan"), ("falling", "fall"), ("hissing", "hiss"),
    ("fizzed", "fizz"), ("failing", "fail"), ("filing", "file"), ("happy", "happi"), ("sky", "sky"),
    ("relational", "relat"), ("conditional", "condit"), ("generalization", "gener"),
    ("oscillators", "oscil"), ("running", "run"), ("hopeful", "hope"), ("goodness", "good"),
    ("adjustment", "adjust"), ("controll", "control"), ("roll", "roll"), ("is", "is"), ("a", "a"),
]


@pytest.mark.parametrize("word,expected", CASES)
def test_stem(word, expected):
    assert stem(word) == expected


def test_digits_and_underscore_are_consonants():
    assert stem("abc123s") == "abc123"
    assert stem("x_y") == "x_y"


def test_long_run_of_y_stems_in_linear_time():
    assert stem("y" * 24_000).startswith("yyy")
    assert stem("syzygy") == "syzygi"
