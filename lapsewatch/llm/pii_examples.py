"""Generate labelled sentences for training a PII detector when no annotated corpus is available.

All values are synthetic and built from random characters. Each sentence contains one value: either
PII or a hard negative such as a date, checksum or order number. Values that can only be classified
from context appear as both positive and negative examples.
"""

import string
from collections.abc import Callable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm.pii_candidates import CUES, NON_PII_CUES, iban_mod97, passes_luhn
from lapsewatch.session import create_small_df

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Template placeholders. Each is replaced by one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "!": "123456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_CUE_SEPARATORS = (
    " ",
    " ",
    ": ",
    "=",
    " = ",
    ' = "',
    '": "',
    " is ",
    " number ",
    " no. ",
)

type _Maker = Callable[[Random], str]


def _template_generator(*templates: str) -> _Maker:
    def generate(chance: Random) -> str:
        template = chance.choice(templates)
        return "".join(chance.choice(_ALPHABETS.get(char, char)) for char in template)

    return generate


def _card_generator(luhn_valid: bool, *templates: str) -> _Maker:
    def generate(chance: Random) -> str:
        while True:
            number = _template_generator(*templates)(chance)
            if passes_luhn("".join(filter(str.isdigit, number))) == luhn_valid:
                return number

    return generate


def _generate_iban(chance: Random) -> str:
    country_code, bban = _template_generator("^^")(chance), _template_generator(
        "#" * 18, "#" * 20, "^^^^" + "#" * 14
    )(chance)
    iban = f"{country_code}{98 - iban_mod97(f'{country_code}00{bban}'):02d}{bban}"
    return chance.choice(["", " "]).join(
        iban[i : i + 4] for i in range(0, len(iban), 4)
    )


# Values identifiable as PII from their format alone.
_UNAMBIGUOUS_GENERATORS = [
    (
        "email",
        _template_generator(
            "~~~~ [at] ~~~~~ [dot] com", "~.~~~~(at)~~~~.org", "~~~# at ~~~~ dot net"
        ),
    ),
    (
        "email",
        _template_generator(
            "~~~~~ @ ~~~~~~.de", "~~é~~@~~~~~.fr", "~~~~ AT ~~~ DOT ~~~~ DOT edu"
        ),
    ),
    (
        "ip",
        _template_generator(
            "2001:db8::%%%%:%%%", ":".join(["%%%%"] * 8), "1##[.]##[.]1##[.]!"
        ),
    ),
    (
        "card",
        _card_generator(
            True, "4###.####.####.####", "5###/####/####/####", "4### #### #### ####"
        ),
    ),
    (
        "phone",
        _template_generator(
            "(!##) ###-####", "!##-###-####", "!##.###.####", "0! ## ## ## ##"
        ),
    ),
    ("ssn", _template_generator("!##-##-####")),
    ("iban", _generate_iban),
]
# Values that count as PII only when preceded by a cue word of the same kind.
_AMBIGUOUS_GENERATORS = [
    (
        "card",
        _card_generator(False, "#" * 16, "#### #### #### ####", "####-####-####-####"),
    ),
    (
        "phone",
        _template_generator("!#########", "!##-####", "!## ### ###", "0!## #######"),
    ),
    ("ssn", _template_generator("!########", "!## ## ####")),
    ("secret", _template_generator("%" * 32, "%" * 40, "%" * 64)),
    (
        "secret",
        _template_generator("#" + "*" * 23, "~~_#" + "*" * 35, "^^^^#^^^#^^^^#^^^^^^"),
    ),
]
_PASSWORD_GENERATOR = _template_generator(
    "^~~~~##$", "~~~~~~#", "****#*****", "~~~#~~_~~##"
)
_NON_PII_GENERATOR = _template_generator(
    *(
        "20##-0!-1#",
        "1#.0!.19##",
        "0!/2#/20##",
        "20##-0!-2# 1#:3#:0#",
        "1#:2#:4#",
        "19##-20##",
    ),
    *(
        "! ### ###",
        "!#.###.###",
        "!####.####",
        "!# !# !# !# !# !#",
        "!## !### !# !####",
    ),
    *(
        "978-#-####-####-#",
        "!.#.####.###",
        "3##.4##.#.9##",
        "^^## ^^^^ ^^^^ ####",
        "1" + "#" * 12,
    ),
    *(
        "~~~~ at ~~~~~.^~~~",
        "~~~ at ~~~~~~.com",
        "~~~~: ~~~~~~~~",
        "~~~~=~~~~~~#",
        "~~~~::~~~",
    ),
    *("https://~~~~~.org/~~~~/####/~~~~-~~~~", "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"),
    *("key: ~~~~~~~~", "secret: ~~~~~~~", "~~~~~_~~~~~_~~~~_v#", "!" + "#" * 15),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 42
) -> DataFrame:
    """Return ``count`` synthetic sentences as ``text``, with their PII labels as ``spans``."""
    chance = Random(seed)
    return create_small_df(
        spark, [_generate_sentence(chance) for _ in range(count)], EXAMPLE_SCHEMA
    )


def _generate_sentence(chance: Random) -> tuple[str, list[dict]]:
    kind, cue, value = _generate_value_with_context(chance)
    prefix = f"{_generate_filler(chance)} {cue}".lstrip()
    suffix = '"' * cue.endswith('"') + chance.choice([" ", " ", ". ", ", ", "\n"])
    if kind == "card" and chance.random() < 0.4:
        # An expiry date or CVV often follows, which breaks the strict pattern's Luhn check.
        suffix = _template_generator(" ## ", " ### ", " 0!/2# ")(chance)
    spans = [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
    return prefix + value + suffix + _generate_filler(chance), spans if kind else []


def _generate_value_with_context(chance: Random) -> tuple[str | None, str, str]:
    """Return ``(kind, cue, value)``. The cue precedes the value; ``kind`` is None for non-PII."""

    def generate_cue(
        words: tuple[str, ...], separators: tuple[str, ...] = _CUE_SEPARATORS
    ) -> str:
        apply_case = chance.choice([str.lower, str.capitalize, str.upper])
        return apply_case(chance.choice(words)) + chance.choice(separators)

    non_pii_cue = chance.choice(["", generate_cue(NON_PII_CUES)])
    match chance.choices(
        ["evident", "cued", "uncued", "password", "other"], [6, 5, 4, 1, 5]
    )[0]:
        case "evident":
            kind, generate = chance.choice(_UNAMBIGUOUS_GENERATORS)
            return kind, chance.choice(["", generate_cue(CUES[kind])]), generate(chance)
        case "cued":
            kind, generate = chance.choice(_AMBIGUOUS_GENERATORS)
            return kind, generate_cue(CUES[kind]), generate(chance)
        case "uncued":
            return None, non_pii_cue, chance.choice(_AMBIGUOUS_GENERATORS)[1](chance)
        case "password":
            return (
                "secret",
                generate_cue(CUES["secret"], (": ", "=", ' = "')),
                _PASSWORD_GENERATOR(chance),
            )
    return None, non_pii_cue, _NON_PII_GENERATOR(chance)


def _generate_filler(chance: Random) -> str:
    generate_word = _template_generator("~~", "~~~", "~~~~~", "^~~~~~~", "~~~~,")
    return " ".join(generate_word(chance) for _ in range(chance.randrange(8)))
