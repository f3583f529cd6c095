"""Weak supervision for the PII tagger: labelled synthetic mentions injected into real text.

The corpus has no name annotations, so synthetic names and numbers are injected into its passages. Positive
examples appear both with a cue, such as a title or a matching email address, and without one. Negative examples
use the same bare mentions with no cue. The tagger can distinguish the two only through its skip edges.
"""

from __future__ import annotations

import re
from random import Random

from tablewash.llm.identifiers import Span
from tablewash.llm.skip_chain import CUES

# Angle brackets mark PII spans. Each kind maps to (templates with a cue, bare templates).
_TEMPLATES = {
    "name": (
        (
            "{title} <{last}>",
            "{title}. <{last}>",
            "{title} <{first} {last}>",
            "{title}. <{first} {last}>",
            "{address} <{last}>",
            "{address} <{first} {last}>",
            "{field}: <{first} {last}>",
            "my {field} is <{first} {last}>",
            "{login}@example.org",
            "{login}@mail.example.com",
        ),
        (
            "<{last}>",
            "<{last}>",
            "<{first} {last}>",
            "<{first} {last}>",
            "<{last}s>",
            "<{lower}>",
            "<{upper}>",
        ),
    ),
    "phone": (
        (
            "{phone}: <{a} {b} {c}>",
            "{phone} <{a}-{b}-{c}>",
            "{phone}. <{a}/{b} {c}>",
            "{phone}: (<{a}) {b}-{c}>",
            "{phone} number <{a}.{b}.{c}>",
            "+1 ({a}) {b}-{c}",
            "+44 {a} {b} {c}",
        ),
        ("<{a} {b} {c}>", "<{a}-{b}-{c}>", "(<{a}) {b}-{c}>", "<{b}-{c}>"),
    ),
    "card": (
        (
            "{card}: <{c} {d} {e} {f}>",
            "{card} <{c}-{d}-{e}-{f}>",
            "{card} number <{c} {d} {e} {f}>",
        ),
        ("<{c} {d} {e} {f}>", "<{c}-{d}-{e}-{f}>"),
    ),
}
# Phone numbers that are written in pairs of digits.
_PAIRED_PHONES = (
    (
        "+33 {x} {p} {q} {r} {s}",
        "+33 {x} {p} {q} {r} {s}",
        "{phone}: <0{x} {p} {q} {r} {s}>",
    ),
    (
        "<0{x} {p} {q} {r} {s}>",
        "<{x} {p} {q} {r} {s}>",
        "<0{x}.{p}.{q}.{r}.{s}>",
        "<0{x}-{p}-{q}-{r}-{s}>",
    ),
)
# Non-PII numbers that happen to share a digit group with such a phone number.
_COINCIDENTAL_REPEATS = ("{x}", "{p}", "{q}", "{x}.{r}", "{c}-0{y}-{s}", "{p}.{y}.{c}")
# Cue words that are not followed by PII.
_FALSE_CUES = (
    "{address}. {last}",
    "{field}. {first}",
    "{field} of {a}",
    "{phone}. {first}",
    "{card}, {last}",
)
# Versions, amounts, dates, times and serial numbers.
_NON_PII_NUMBERS = (
    "{x}.{y}",
    "{last} {x}.{y}",
    "{x}.{y}.{z}",
    "{a}.{z}",
    "{x},{a}",
    "{x}-{y}",
    "{c}",
    "{c}-0{x}-{z}",
    "{z}/{x}/{c}",
    "{z}.{x}.{c}",
    "{x}:{z}",
    "{c}{d}{e}{f}",
)
_CONTEXT_TEMPLATES = (" {} ", " {}, ", " {}. ", " {}.\n", ". {} ", ", {} ", ".\n{} ")


def inject_synthetic_mentions(passage: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert synthetic mentions between the passage's words and return the new text and its labelled PII spans."""
    parts: list[tuple[str, str | None]] = [
        (word, None) for word in re.split("(?<= )", passage)
    ]

    def insert_mention(mention: str, kind: str) -> None:
        parts.insert(
            rng.randrange(len(parts) + 1),
            (f"and{rng.choice(_CONTEXT_TEMPLATES).format(mention)}so ", kind),
        )

    for _ in range(4):
        kind, slots = rng.choice(
            ("name", "name", "name", "phone", "phone", "card")
        ), _generate_slot_values(rng)
        is_paired = kind == "phone" and rng.random() < 0.35
        cued_templates, bare_templates = (
            _PAIRED_PHONES if is_paired else _TEMPLATES[kind]
        )
        mentions = rng.choices(bare_templates, k=rng.randrange(4)) + rng.choices(
            _COINCIDENTAL_REPEATS, k=2 * is_paired
        )
        is_pii = rng.random() < 0.5
        mentions.append(
            rng.choice(cued_templates if is_pii else bare_templates + _FALSE_CUES)
        )
        if "{login}" in mentions[-1]:
            # A login that recurs in lowercase is more likely an ordinary word (e.g. "no.reply") than a name.
            slots["lower"] = slots["last"]
        for template in mentions:
            insert_mention(template.format(**slots), kind if is_pii else "")
        insert_mention(
            rng.choice(_NON_PII_NUMBERS).format(**_generate_slot_values(rng)), ""
        )

    text, spans = "", []
    for part, kind in parts:
        if kind and "<" in part:
            spans.append(
                Span(kind, len(text) + part.index("<"), len(text) + part.index(">") - 1)
            )
        text += part if kind is None else re.sub("[<>]", "", part)
    return text, spans


def _generate_slot_values(rng: Random) -> dict[str, str]:
    def generate_name() -> str:
        return "".join(
            rng.choice("bdgklmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.randint(1, 4))
        )

    first, last = generate_name(), generate_name()
    slots = {
        group: rng.choice((str.lower, str.title))(rng.choice(words))
        for group, words in CUES.items()
    }
    widths = {
        "x": 1,
        "y": 1,
        "z": 2,
        "a": 3,
        "b": 3,
        "c": 4,
        "d": 4,
        "e": 4,
        "f": 4,
    } | dict.fromkeys("pqrs", 2)
    slots |= {
        slot: f"{rng.randrange(10**width):0{width}}" for slot, width in widths.items()
    }
    slots |= {"lower": last, "upper": last.upper()}
    return slots | {
        "first": first.title(),
        "last": last.title(),
        "login": first + rng.choice("._") + last,
    }
