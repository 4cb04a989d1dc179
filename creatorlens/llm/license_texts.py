"""Whole texts of standard licences, under the headings and in the lengths in which they are usually copied."""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).with_name("licenses")

# Where the terms end and advice on using the licence begins.
ADVICE = re.compile(r"^ *(?:APPENDIX: How to apply|Appendix: How to Apply|How to Apply These Terms|ADDENDUM: How to use)", re.MULTILINE)
END_OF_TERMS = re.compile(r"^ *END OF TERMS AND CONDITIONS\s*\Z", re.MULTILINE)

HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"),
}


def headed(name: str, text: str) -> list[tuple[str, str]]:
    """A text alone and under each usual heading of its licence."""
    return [(name, text), *((name, f"{heading}\n\n{text}") for heading in HEADINGS.get(name, ()))]


def bsd_texts(regents: str) -> list[tuple[str, str]]:
    """BSD texts with two and three clauses, numbered or not, that name the regents or the copyright holder."""
    found = []
    for holder in (None, "HOLDER", "OWNER"):
        text = regents
        if holder:
            text = text.replace("name of the University", "name of the copyright holder")
            text = text.replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND").replace("THE REGENTS OR", f"THE COPYRIGHT {holder} OR")
        two = re.sub(r"^3\. .*?\n\n", "\n", text, flags=re.MULTILINE | re.DOTALL)
        for name, whole in (("BSD-3-Clause", text), ("BSD-2-Clause", two)):
            found += headed(name, whole) + headed(name, re.sub(r"^\d\. ", "* ", whole, flags=re.MULTILINE))
    return found


def standard_texts() -> list[tuple[str, str]]:
    """Names and texts of the licences in the package's folder; with and without the advice that follows the terms."""
    found = []
    for path in sorted(FOLDER.glob("*.txt")):
        name, text = path.stem, path.read_text("utf-8")
        if name == "BSD-3-Clause":
            found += bsd_texts(text)
            continue
        terms = ADVICE.split(text)[0]
        found += [(name, t) for t in dict.fromkeys((text, terms, END_OF_TERMS.sub("", terms)))]
    return found
