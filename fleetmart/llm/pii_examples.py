"""Synthetic training data for the PII tagger, for teams that have no annotated text.

Corpus documents provide the background text. Synthetic names and numbers are inserted both with
and without a context cue. Place names and order numbers in the same formats are added as hard
negatives, so an uncued mention can only be identified as PII through its link to a cued one.
"""

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length, lit, sequence

from fleetmart.llm.batches import sanitize_utf8, with_text_columns
from fleetmart.llm.frames import bounded_sample, deterministic_uniform
from fleetmart.llm.pii_patterns import REFUTED, luhn_checksum, match_patterns
from fleetmart.llm.spans import SPANS_SCHEMA, Span
from fleetmart.sources.scratch import stage

# Context templates for people, phone numbers, places or companies, and other numbers.
_PERSON_TEMPLATES = (
    "Mr. {}|Mrs. {}|Ms. {}|Dr. {}|Prof. {}|Mr {}|Mrs {}|Dear {}|my name is {}|Name: {}|"
    "signed by {}|Regards, {}|Herr {}|Frau {}|Monsieur {}|Madame {}|Señor {}|Señora {}"
).split("|")
_PHONE_TEMPLATES = (
    "call {}|call me at {}|phone {}|Phone: {}|Tel. {}|Tel: {}|mobile {}|fax {}|Telefon {}|"
    "téléphone {}|teléfono {}"
).split("|")
_NON_PERSON_TEMPLATES = (
    "{}|{}|in {}|the {}|from {}|at {}|by {}|is {}|{} Street|{} Ltd".split("|")
)
_NUMBER_TEMPLATES = "{}|{}|order {}|invoice {}|No. {}|part {}|version {}|at {}".split(
    "|"
)
# Formats for national phone numbers and for non-PII numbers.
_PHONE_FORMATS = (
    "###-###-####",
    "(###) ###-####",
    "###.###.####",
    "###-####",
    "0### ######",
)
_NUMBER_FORMATS = (
    "####",
    "##",
    "####-##-##",
    "#.#.#",
    "#,###.##",
    "#" * 16,
    "9##.##.###.#",
)

_Phrase = tuple[str, str, str | None]


def generate_synthetic_examples(
    docs: DataFrame, examples: int = 600, max_characters: int = 1500, text: str = "text"
) -> DataFrame:
    """Generate approximately ``examples`` rows of ``text`` with ground-truth ``spans``.

    Background texts have at most ``max_characters``. Pattern matches in them are also labelled,
    but any real names are treated as non-PII. A small corpus is reused several times, and an empty
    one yields only synthetic phrases.
    """
    texts_df = docs.select(sanitize_utf8(docs[text]).alias("text"))
    eligible_df = texts_df.filter(length("text") <= max_characters)
    background_df = bounded_sample(
        eligible_df, examples, deterministic_uniform("text")
    ).distinct()
    background_df = stage(background_df.union(docs.sparkSession.sql("SELECT ''")))
    copy_index = explode(
        sequence(lit(1), lit(max(1, round(examples / background_df.count()))))
    )
    seeds_df = background_df.select(copy_index.alias("use"), "text").selectExpr(
        "use || ' ' || text AS seed"
    )

    def generate_batch(seeds: pa.Array) -> dict:
        return dict(
            zip(("text", "spans"), zip(*map(_generate_example, seeds.to_pylist())))
        )

    return with_text_columns(
        seeds_df, "seed", generate_batch, f"text string, {SPANS_SCHEMA}"
    ).drop("seed")


def _generate_example(seed: str) -> tuple[str, list[Span]]:
    """Insert synthetic phrases into the seed text, after dropping its leading copy index."""
    draw = random.Random(seed)
    words = seed.split(" ")[1:]
    phrases = [("{}", word, None) for word in words]
    # Add a lowercase filler after each mention so it cannot merge with the next mention or a
    # capitalized word.
    fillers = [word.lower() for word in words if word.isalpha()] or ["and"]
    for generate in _PHRASE_GENERATORS:
        for template, mention, kind in generate(draw):
            sentence_start = (
                f" {draw.choice(fillers).title()}" if template.endswith(".") else ""
            )
            phrase = (
                f"{template}{sentence_start} {draw.choice(fillers)}",
                mention,
                kind,
            )
            phrases.insert(draw.randint(0, len(phrases)), phrase)
    parts, spans, offset = [], [], 0
    for template, mention, kind in phrases:
        if kind:
            start = offset + template.index("{")
            spans.append(Span(kind, start, start + len(mention), "invention"))
        parts.append(template.format(mention))
        offset += len(parts[-1]) + 1
    text = " ".join(parts)
    return (
        text,
        [span for span in match_patterns(text) if span.origin != REFUTED] + spans,
    )


def _random_word(draw: random.Random) -> str:
    syllables = (
        draw.choice("bdfgjklmnprstvz") + draw.choice("aeiou") for _ in range(4)
    )
    return "".join(syllables).title()


def _random_digits(draw: random.Random, number_format: str) -> str:
    return "".join(
        str(draw.randrange(10)) if char == "#" else char for char in number_format
    )


def _generate_mentions(
    draw: random.Random, cue: str, variants: list[str], kind: str | None
) -> list[_Phrase]:
    """Generate a cued mention of the first variant and up to six uncued mentions of any variant."""
    repeats = draw.choices(variants, k=draw.choice((0, 0, 0, 1, 1, 2, 6)))
    templates = (
        "{}",
        "{}",
        "{}",
        "{}",
        f"{_random_word(draw).lower()}. {_random_word(draw)} {{}}",
    )
    mentions = [
        (cue, variants[0]),
        *((draw.choice(templates), variant) for variant in repeats),
    ]
    return [
        (template + draw.choice(("", "", ",", ".")), variant, kind)
        for template, variant in mentions
    ]


def _make_name_generator(
    cues: list[str], kind: str | None
) -> Callable[[random.Random], list[_Phrase]]:
    def generate(draw: random.Random) -> list[_Phrase]:
        words = [_random_word(draw) for _ in range(draw.choice((1, 1, 2, 2, 3)))]
        variants = [" ".join(words), words[0], words[-1], words[-1].upper()]
        return _generate_mentions(draw, draw.choice(cues), variants, kind)

    return generate


def _make_number_generator(
    cues: list[str], kind: str | None
) -> Callable[[random.Random], list[_Phrase]]:
    def generate(draw: random.Random) -> list[_Phrase]:
        number = _random_digits(draw, draw.choice(_PHONE_FORMATS))
        variants = [number, number.replace("-", "."), number.replace("-", "")]
        return _generate_mentions(draw, draw.choice(cues), variants, kind)

    return generate


def _generate_international_phone(draw: random.Random) -> list[_Phrase]:
    local_number = _random_digits(draw, draw.choice(_PHONE_FORMATS[:2]))
    return _generate_mentions(
        draw, "{}", [f"+{draw.randint(1, 99)} {local_number}", local_number], "phone"
    )


def _generate_structured_pii(draw: random.Random) -> list[_Phrase]:
    card_prefix = _random_digits(draw, "#" * 15)
    mentions = {
        "email": f"{_random_word(draw)}.{_random_word(draw)}@example.org".lower(),
        "ip": ".".join(str(draw.randrange(256)) for _ in range(4)),
        "card": f"{card_prefix}{-luhn_checksum(card_prefix + '0') % 10}",
    }
    kind = draw.choice(list(mentions))
    return [("{}", mentions[kind], kind)]


def _generate_headline(draw: random.Random) -> list[_Phrase]:
    headline = " ".join(
        draw.choices([_random_word(draw) for _ in range(6)], k=draw.randint(4, 12))
    )
    return _generate_mentions(
        draw, "{}", [draw.choice((headline, headline.upper()))], None
    )


def _generate_non_pii_number(draw: random.Random) -> list[_Phrase]:
    number = _random_digits(draw, draw.choice(_NUMBER_FORMATS))
    return _generate_mentions(draw, draw.choice(_NUMBER_TEMPLATES), [number], None)


_PHRASE_GENERATORS = [
    *[_make_name_generator(_PERSON_TEMPLATES, "person")] * 2,
    *[_make_name_generator(_NON_PERSON_TEMPLATES, None)] * 3,
    _make_number_generator(_PHONE_TEMPLATES, "phone"),
    *[_make_number_generator(_NUMBER_TEMPLATES, None)] * 2,
    _generate_international_phone,
    _generate_structured_pii,
    _generate_headline,
    _generate_non_pii_number,
]
