"""Synthetic labelled sentences that train the default detector when a corpus has no personal data labels.

Every value is generated randomly from a mask, so none comes from a real person. Unambiguous formats, such as a phone
number with an area code in parentheses, are labelled in any context. Ambiguous formats, such as nine bare digits, are
labelled only after a context keyword, and also appear unlabelled without one. The hard negatives are values that
follow the same keywords in prose and code: ordinary words, variable names, function calls and placeholders.
"""

import random
import string
from collections.abc import Callable
from dataclasses import dataclass

# The alphabet for each mask wildcard. All other characters are literals.
_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": string.digits + "abcdef",
    "%": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}

_PII_PREFIXES = {
    "email": ("mail: ", "contact ", "write to ", "Kontakt: ", "courriel : ", "correo "),
    "ip": ("IP ", "host ", "server at ", "client address "),
    "card": (
        "card ",
        "Visa ",
        "card number: ",
        "Kreditkarte ",
        "carte bancaire ",
        "tarjeta ",
    ),
    "phone": (
        "phone: ",
        "Tel. ",
        "call me on ",
        "mobile ",
        "fax ",
        "Telefon ",
        "téléphone ",
        "llame al ",
    ),
    "iban": ("IBAN ", "IBAN: ", "account ", "Konto ", "compte ", "cuenta "),
    "national_id": (
        "SSN ",
        "SSN: ",
        "social security number ",
        "tax id ",
        "passport no. ",
    ),
    "secret": (
        "password=",
        "password: ",
        'token = "',
        "api_key='",
        "secret: ",
        "Bearer ",
        "Passwort: ",
        "pwd=",
    ),
}
_KEY_PREFIXES = ("key: ", "key=", "primary key: ", "sort key=", 'key = "')
_MISLEADING_PREFIXES = (
    "Turkey: ",
    "hockey: ",
    "secretary: ",
    "tokenizer=",
    "token type: ",
    "password policy: ",
    "secret file=",
)
_NON_PII_PREFIXES = (
    *(
        "order ",
        "invoice no. ",
        "ISBN ",
        "version ",
        "serial: ",
        "commit ",
        "sha256=",
        "checksum: ",
        "ref ",
        "total: ",
    ),
    *(
        "ticket #",
        "tracking ",
        "pages ",
        "$",
        "name=",
        'title = "',
        "note: ",
        "colour: ",
        "id=",
        "example.org/",
    ),
)
_FILLER_WORDS = "the of and a to in is for on with der und die mit le la et pour el de y con was see then there".split()


def _with_luhn_digit(number: str) -> str:
    digits = [int(char) for char in reversed(number[:-1]) if char.isdigit()]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[0::2]) + sum(
        digits[1::2]
    )
    return number[:-1] + str(-total % 10)


def _with_invalid_luhn_digit(number: str) -> str:
    return number[:-1] + str((int(_with_luhn_digit(number)[-1]) + 3) % 10)


def _with_iban_check_digits(account: str) -> str:
    rearranged = (account[4:] + account[:2] + "00").replace(" ", "")
    check_digits = 98 - int("".join(str(int(char, 36)) for char in rearranged)) % 97
    return f"{account[:2]}{check_digits:02d}{account[4:]}"


@dataclass(frozen=True)
class _ValueFormat:
    """Masks for values of one `kind` (None for non-PII). If `leads` is set, values always get one of those prefixes."""

    kind: str | None
    masks: tuple[str, ...]
    needs_lead: bool = False
    finish: Callable[[str], str] = str
    leads: tuple[str, ...] = ()


_CARD_MASKS = (
    "!###############",
    "!### #### #### ####",
    "!###-####-####-####",
    "!###.####.####.####",
)
_IBAN_MASKS = ("DE00 #### #### #### #### ##", "ES00" + 20 * "#", "GB00^^^^" + 14 * "#")
_KEY_MASKS = (
    "#" + 17 * "&",
    "#" + 31 * "&",
    "#" + 39 * "&",
    "#" + 63 * "&",
    "#" + 39 * "%",
    23 * "*" + "#",
)
_PASSWORD_MASKS = ("^~~~~~##", "~~~~~~#", "^~~~~~~~####", "^~#~~#~!", 11 * "*" + "#")
_WORD_MASKS = (
    *("~" * length for length in (6, 8, 10, 13, 17)),
    "^~~~~~",
    "^~~~~~~~~~",
    "^^^^^^^^",
    "~~~~-~~~~~~",
)
_CODE_MASKS = (
    *(
        "~~~~~~~~_~~",
        "~~~_~~~~_~~~~~",
        "~~~~^~~~~",
        "^^^^_^^^_^^^",
        "~~~~.~~~~~~~~",
        "~~~~~_~~~#",
        "~~~~.~~~#",
    ),
    *(
        "~~~~~~~()",
        "~~~~.~~~(~~~~",
        "~~~~~~[#]",
        "~~~~##(~~)",
        "~~~~~~)",
        "<~~~~~~~~>",
        "${^^^^^^}",
        "{~~~~~}",
    ),
)
_CALL_MASKS = (
    *(
        "~~~~[#]",
        "~~~~~[~+#]",
        "~~~~~~~[~~~~~~-#]",
        "~~~~.~~~~(#)",
        "~~~~~~~~.~~~~~~~~~(#))",
        "~~~~._~~.~~~~(#)[#]",
    ),
    *(
        "~~~~.~~~~~~~~~(~~~(~~~))",
        "~~~~~().~~~~~~~~~~(~~~~~~~",
        "^~~~~~~~~._~~~~_~~~)",
        "_~~~~~~~~_~~~~.~~~(~~~~",
    ),
)
_IDENTIFIER_MASKS = (
    *(
        "^^^_^^^^^^_^^^_###_^^^",
        "^~~~^~~~~##^~~~~~~",
        "_~~~_~~~~~~~##_~~~~~",
        "~~~##_##-~~~~~-~~~",
        "^^^-####-#",
    ),
    *(
        "~~~~~~~~~~~_~~~~~~~~~~_~~~~~~~~_~#_~~~~~~~",
        "^^^#^~~~~~~~~^~~~~~",
        "#:#:#",
        "::#",
        "#::-#",
        "0/!#",
    ),
)
_VALUE_FORMATS = (
    _ValueFormat(
        "email",
        (
            "~~~~~ [at] ~~~~~~ [dot] org",
            "~~~.~~~~~(at)~~~~~.com",
            "~~~~## {AT} ~~~~ {DOT} net",
        ),
    ),
    _ValueFormat(
        "ip",
        (
            "2###:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
            "2###:&&&::&&&&:&&&:&&&&",
            "fe80::&&&&:&&&&:&&&&:&&&&",
        ),
    ),
    _ValueFormat(
        "ip",
        (
            "2###:0&&#:0000:00##:0000:#&#&:0###:####",
            "2###:####:####::####",
            "2###:&&#::#",
        ),
    ),
    _ValueFormat("card", _CARD_MASKS, finish=_with_luhn_digit),
    _ValueFormat("card", _CARD_MASKS, needs_lead=True, finish=_with_invalid_luhn_digit),
    _ValueFormat(
        "phone",
        (
            "(!##) ###-####",
            "!##-###-####",
            "!##.###.####",
            "0! ## ## ## ##",
            "0!## #######",
            "0!#/#####",
        ),
    ),
    _ValueFormat(
        "phone",
        (
            "+1 (!##) ###-####",
            "+!# ! ## ## ## ##",
            "+!# !## #######",
            "+1-!##-###-####",
        ),
    ),
    _ValueFormat(
        "phone",
        ("!#########", "0#########", "!## ### ###", "!##-####"),
        needs_lead=True,
    ),
    _ValueFormat("iban", _IBAN_MASKS, finish=_with_iban_check_digits),
    _ValueFormat("national_id", ("!##-##-####",)),
    _ValueFormat("national_id", ("!########", "!## ## ####"), needs_lead=True),
    _ValueFormat(
        "secret",
        (
            "AKIA" + 16 * "%",
            "AKIA" + 16 * "^",
            "ghp_" + 35 * "*" + "#",
            "sk-#" + 31 * "*",
        ),
    ),
    _ValueFormat("secret", _KEY_MASKS, needs_lead=True),
    _ValueFormat("secret", _KEY_MASKS, leads=_PII_PREFIXES["secret"] + _KEY_PREFIXES),
    _ValueFormat("secret", _PASSWORD_MASKS, needs_lead=True),
    _ValueFormat(
        None, _PASSWORD_MASKS + _WORD_MASKS, leads=_KEY_PREFIXES + _MISLEADING_PREFIXES
    ),
    _ValueFormat(None, _WORD_MASKS, leads=_PII_PREFIXES["secret"]),
    _ValueFormat(None, _CODE_MASKS, leads=_PII_PREFIXES["secret"] + _KEY_PREFIXES),
    _ValueFormat(None, _CALL_MASKS, leads=_PII_PREFIXES["secret"] + _KEY_PREFIXES),
    _ValueFormat(None, _IDENTIFIER_MASKS),
    _ValueFormat(
        None,
        ("0!/0!/20##", "0!.1#.20##", "20##-0!-0!", "0!.3#", "1#.4#"),
        leads=_PII_PREFIXES["phone"],
    ),
    _ValueFormat(
        None,
        (
            "20##-0!-1#",
            "1#.0!.19##",
            "1#/0!/20##",
            "20##-0!-2# 1#:3#:4#",
            "1#:2#:3#",
            "19##-20##",
            "20##",
        ),
    ),
    _ValueFormat(
        None,
        (
            "!.#",
            "!.##.##",
            "!.##",
            "!#",
            "!##",
            "!####",
            "! ### ###",
            "!##.###.###",
            "!#.######",
            "!#-!#",
        ),
    ),
    _ValueFormat(
        None,
        (
            "978-#-###-#####-#",
            "!##.9##.#.##",
            "!# !# !# !# !#",
            "!####-####",
            "^^##" + 14 * "#",
        ),
    ),
    _ValueFormat(
        None,
        (
            "&&&&&&&#-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
            "~~~~~_~~~~~~_20##_~~~",
            "~~~~-~~~~~~~-~~~~-#",
            22 * "#",
        ),
    ),
    _ValueFormat(
        None,
        (
            "https://~~~~~.org/~~~~",
            "~~~~~~",
            "~~~~~~~~",
            "^~~~~~~~~",
            "~~~::~~~~~~",
            "~~~~~~~~~~~~~~~~~#",
        ),
    ),
)


def generate_synthetic_examples(count: int = 3200, seed: int = 0) -> list[dict]:
    """Generate `count` rows of `text` and labelled `spans`, each span with `kind`, `start` and `end`."""
    rng = random.Random(seed)
    return [
        _generate_example(rng, _VALUE_FORMATS[i % len(_VALUE_FORMATS)])
        for i in range(count)
    ]


def _generate_example(rng: random.Random, value_format: _ValueFormat) -> dict:
    def fill_mask(mask: str) -> str:
        return "".join(rng.choice(_ALPHABETS.get(char, char)) for char in mask)

    def generate_filler() -> str:
        return " ".join(rng.choices(_FILLER_WORDS, k=rng.randint(1, 6)))

    value = value_format.finish(fill_mask(rng.choice(value_format.masks)))
    kind = value_format.kind
    if value_format.leads:
        prefix = rng.choice(value_format.leads)
    elif kind and rng.random() < 0.5:
        prefix = rng.choice(_PII_PREFIXES[kind])
    elif kind and not value_format.needs_lead:
        prefix = ""
    elif not kind and rng.random() < 0.25:
        # Hard negative: a context keyword does not make a date or an ordinary word personal data.
        prefix = rng.choice(_PII_PREFIXES[rng.choice(["card", "phone", "ip"])])
    else:
        prefix = rng.choice(("", rng.choice(_NON_PII_PREFIXES)))
        kind = None
    left_context = f"{generate_filler()} {prefix}"
    closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
    # A long digit run directly after a number prevents the simple patterns from detecting it.
    suffix = rng.choice((" ", " ", ". ", ", ", "\n", f" {fill_mask(22 * '#')} "))
    spans = (
        [
            {
                "kind": kind,
                "start": len(left_context),
                "end": len(left_context) + len(value),
            }
        ]
        if kind
        else []
    )
    return {
        "text": f"{left_context}{value}{closing_quote}{suffix}{generate_filler()}",
        "spans": spans,
    }
