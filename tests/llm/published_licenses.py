"""Loads the published texts of long licenses from the copies installed on Debian and Ubuntu."""

import re
from pathlib import Path

LICENSES_DIR = Path("/usr/share/common-licenses")

# Maps each file name to its SPDX identifier.
SPDX_IDENTIFIERS = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def load_license_variants() -> list[tuple[str, str]]:
    """Return distinct (SPDX id, text) pairs: with and without the appendix, as published and with paragraphs unwrapped."""
    variants = []
    for file_name, spdx_id in SPDX_IDENTIFIERS.items():
        full_text = (LICENSES_DIR / file_name).read_text("utf-8")
        for text in (
            full_text,
            "".join(full_text.partition("END OF TERMS AND CONDITIONS")[:2]),
        ):
            unwrapped = "\n\n".join(
                " ".join(paragraph.split()) for paragraph in re.split(r"\n\s*\n", text)
            )
            variants += [(spdx_id, text), (spdx_id, unwrapped)]
    return list(dict.fromkeys(variants))
