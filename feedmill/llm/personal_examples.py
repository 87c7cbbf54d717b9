"""Generate synthetic training data to bootstrap the PII tagger until labelled text is available.

Every value is randomly generated from a template, so no real personal data is used. In a template,
``#`` is a digit, ``^`` an uppercase letter, ``_`` a lowercase word, ``%`` a hexadecimal digit and
``&`` an uppercase letter or a digit.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession

from feedmill.frames import create_local_df

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# (kind, preceding cue words, templates). No cue is needed if the format alone identifies the kind.
_PII_TEMPLATES = [
    (
        "email",
        [],
        ["_@_._", "_._@_._", "_.##@_#._._", "_##@_._", "_ [at] _ [dot] _", "_(at)_._"],
    ),
    (
        "phone",
        [],
        ["+# (###) ###-####", "+## ## #### ####", "+###########", "+#-###-###-####"],
    ),
    ("phone", [], ["(###) ###-####", "###-###-####", "###.###.####"]),
    (
        "phone",
        ["call", "Tel:", "tel.", "Phone:", "mobile", "Fax"],
        ["##### ######", "###-####"],
    ),
    ("card", [], ["#" * 16, "#" * 15, "#### #### #### ####", "####-####-####-####"]),
    (
        "ip",
        [],
        [
            "###.###.###.###",
            "##.###.##.###",
            "###.##.#.##",
            "#.##.###.###",
            "##.##.##.##",
        ],
    ),
    ("ip", [], [":".join(["%%%%"] * 8)]),
    ("id_number", [], ["###-##-####", "^^" + "#" * 20, "^^## #### #### #### #### ##"]),
    (
        "id_number",
        ["passport", "Passport number:", "SSN", "account number"],
        ["^#######", "#" * 9],
    ),
    ("secret", [], ["^^^^" + "&" * 16, "password=" + "%" * 18, "token=" + "%" * 32]),
    (
        "secret",
        ["token =", "secret:", "API key", "password is"],
        ['"' + "%" * 40 + '"', "%" * 24],
    ),
    (
        "name",
        ["Mr.", "Mrs.", "Ms", "Dr.", "Prof.", "Herr", "Frau", "Mme", "Sra."],
        ["^_", "^_ ^_"],
    ),
    (
        "name",
        ["my name is", "Name:", "Dear", "Sincerely,"],
        ["^_ ^_", "^_ ^. ^_", "^_ ^_-^_"],
    ),
    ("address", [], ["## ^_ Street", "### ^_ Avenue", "# ^_ ^_ Road", "#### ^_ Lane"]),
    (
        "birth_date",
        ["born", "born on", "DOB:", "date of birth"],
        ["##/##/####", "####-##-##"],
    ),
]
# Hard negatives: values that resemble PII but are not.
_NON_PII_TEMPLATES = [
    *[
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "#,###",
        "#,###,###",
        "##.##",
        "$##.##",
    ],
    *[
        "#.#",
        "#.#.#",
        "v#.##.#",
        "version #.",
        "Version #.#.",
        "^^ ^^-^^ #.#.",
        "^^^-####",
    ],
    *[
        "##:##",
        "##:##:##",
        "####-##-##",
        "##/##/####",
        "on ##.##.####",
        "####-####",
        "pp. ##-##",
    ],
    *[
        "order ########",
        "(####)",
        "(#)",
        "+#",
        "# + ## = ##",
        "## ## ## ##",
        "#### ####",
        "##th",
    ],
    *[
        "^_ ^_",
        "^_ ^_ ^_",
        "^^^ ^_ ^_ ^_,",
        "## ^_ ####",
        "### ^_ _",
        "the street",
        "^_ Road",
    ],
    *[
        "https://_._/_",
        "www._._",
        "_._",
        "@_",
        "_=#",
        "_ = _",
        '"_"',
        "(_)",
        "_-_",
        "_'s",
        "|",
    ],
    *[
        "commit " + "%" * 40,
        "%" * 8,
        "___",
        "^___",
        "the token _",
        "password _",
        "key _",
        "dear _",
    ],
    *[
        "name _",
        "name is _",
        "name. ^_ _",
        "call _",
        "born in ^_",
        "number #",
        "at _",
        "is ^_",
    ],
    *[
        "_ on ####-##-##",
        "on ##/##/####",
        "_ of ##/##/####",
        "^_: ####-##-##",
        "on ####-##-##",
    ],
    *[
        " ".join([word] * 20)
        for word in ("^_", "^_", "^_.", "^_,", "^", "^.", "^^^", "##")
    ],
    *[" ".join([word] * 20) for word in ("On", "At", "is")],
]
_STOP_WORDS = ["the", "of", "a", "is", "on", "at", "my", "de", "la", "und"]
_NOISE = ["!!", "###", "$$$", "%%%", "&&&", "***", " |"]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 2400, seed: int = 0
) -> DataFrame:
    """Generate synthetic lines of ``text``, about half of them with PII labelled in ``spans``."""
    rng = random.Random(seed)
    return create_local_df(
        spark, [_generate_example(rng) for _ in range(count)], LABELLED_SCHEMA
    )


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    noise = rng.choice(_NOISE) if rng.random() < 0.12 else ""
    text, spans = _generate_filler(rng, noise), []
    for _ in range(rng.choice([1, 1, 1, 2])):
        if rng.random() < 0.5:
            kind, cues, templates = rng.choice(_PII_TEMPLATES)
            text += f"{rng.choice(cues)} " if cues else ""
            value = _fill_template(rng, rng.choice(templates))
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        else:
            value = _fill_template(rng, rng.choice(_NON_PII_TEMPLATES))
        text += f"{value}{noise or rng.choice(['', '', '', '.', ','])} {_generate_filler(rng, noise)}"
    return (text.upper() if noise == "!!" else text).rstrip(), spans


def _generate_filler(rng: random.Random, noise: str) -> str:
    stop_word = rng.choice(_STOP_WORDS)
    templates = ["_"] * 6 + [
        "_,",
        "_.",
        "^_",
        "^_.",
        "__",
        stop_word,
        stop_word.capitalize(),
    ]
    words = (
        _fill_template(rng, rng.choice(templates)) for _ in range(rng.randrange(5))
    )
    return "".join(f"{word}{noise} " for word in words)


def _fill_template(rng: random.Random, template: str) -> str:
    alphabets = {
        "#": string.digits,
        "^": string.ascii_uppercase,
        "_": string.ascii_lowercase,
        "%": string.digits + "abcdef",
        "&": string.ascii_uppercase + string.digits,
    }
    return "".join(
        "".join(
            rng.choices(
                alphabets.get(char, char), k=rng.randint(1, 9) if char == "_" else 1
            )
        )
        for char in template
    )
