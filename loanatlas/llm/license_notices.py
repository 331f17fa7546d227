"""Default notice templates for the license scanner, labelled with SPDX identifiers.

Phrases in braces distinguish a license from similar ones and must match exactly. A license
mentioned without a known version is reported by its family, such as GPL or CC-BY-NC.
"""

from collections.abc import Iterator

CONTINUATION_MARKER = "..."

# License family -> (versions, names that can follow the word "under" in a notice).
_FAMILIES = {
    "AGPL": (["3.0"], ["the GNU Affero General Public License", "the AGPL"]),
    "Apache": (["1.1", "2.0"], ["the Apache License", "the Apache Software License"]),
    "Artistic": (["1.0", "2.0"], ["the Artistic License"]),
    "BSL": (["1.0"], ["the Boost Software License"]),
    "CC0": (["1.0"], ["CC0"]),
    "EPL": (["1.0", "2.0"], ["the Eclipse Public License"]),
    "GFDL": (["1.1", "1.2", "1.3"], ["the GNU Free Documentation License"]),
    "GPL": (["1.0", "2.0", "3.0"], ["the GNU General Public License", "the GPL"]),
    "LGPL": (
        ["2.0", "2.1", "3.0"],
        [
            "the GNU Lesser General Public License",
            "the GNU Library General Public License",
            "the LGPL",
        ],
    ),
    "MPL": (["1.1", "2.0"], ["the Mozilla Public License"]),
}
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
_CC_VARIANTS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# License names that need no version suffix.
_FULL_NAMES = {
    "Apache-2.0": ["the Apache 2.0 License"],
    "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-clause BSD License"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License", "the terms of the MIT License"],
    "MIT-0": ["the MIT No Attribution License"],
    "Unlicense": ["the Unlicense"],
    "Zlib": ["the zlib License"],
}

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the {GNU %s "
    "Public License} as published by the Free Software Foundation, either {version %s} of the "
    "License, or (at your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the %s"
)

# Grant clauses from the licenses themselves, plus the "All rights reserved" notice.
_GRANTS = {
    "AGPL-3.0": _GNU_GRANT % ("Affero General", "3"),
    "Apache-2.0": (
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this '
        "file except in compliance with the License."
    ),
    "BSD-2-Clause": _BSD_GRANT
    % "{distribution. This software} is provided by the copyright",
    "BSD-3-Clause": _BSD_GRANT
    % (
        "distribution. Neither the name of the copyright holder nor the names of its contributors "
        "may be used to {endorse or promote} products derived from this software"
    ),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any {person or organization} obtaining a "
        "copy of the software and accompanying documentation covered by this license"
    ),
    "CC0-1.0": (
        "To the greatest extent permitted by, but not in contravention of, applicable law, "
        "{Affirmer} hereby overtly, fully, permanently, irrevocably and unconditionally waives, "
        "abandons, and surrenders all of Affirmer's Copyright and Related Rights"
    ),
    "GPL-1.0": _GNU_GRANT % ("General", "1"),
    "GPL-2.0": _GNU_GRANT % ("General", "2"),
    "GPL-3.0": _GNU_GRANT % ("General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "LGPL-2.0": _GNU_GRANT % ("Library General", "2"),
    "LGPL-2.1": _GNU_GRANT % ("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_GRANT % ("Lesser General", "3"),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the {Mozilla Public License Version 1.1} (the "
        '"License"); you may not use this file except in compliance with the License.'
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions"
    ),
}

# Opening lines of the full license texts.
_OPENINGS = {
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0": (
        "{Apache License Version 2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND "
        "CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"
    ),
    "Artistic-1.0": (
        "The intent of this document is to state the conditions under which a Package may be "
        "copied, such that the Copyright Holder maintains some semblance of {artistic control}"
    ),
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "MPL-2.0": (
        '{Mozilla Public License Version 2.0} 1. Definitions 1.1. "Contributor" means each '
        "individual or legal entity that creates, contributes to the creation of, or owns Covered "
        "Software."
    ),
}

# Passages that identify a full license text even when its title is missing.
_PASSAGES = {
    "AGPL-3.0": (
        "The {GNU Affero General Public License} is a free, copyleft license for software and "
        "other kinds of works, specifically designed to ensure cooperation with the community"
    ),
    "GPL-1.0": (
        "The license agreements of most software companies try to keep users at the mercy of those "
        "companies. By contrast, our {General Public License} is intended to guarantee your freedom"
    ),
    "GPL-2.0": (
        "This {General Public License} applies to most of the Free Software Foundation's software "
        "and to any other program whose authors commit to using it. ({Some other} Free Software "
        "Foundation software is covered by"
    ),
    "GPL-3.0": (
        "The {GNU General Public License} is a free, copyleft license for software and other kinds "
        "of works."
    ),
    "LGPL-2.0": (
        "This is the first released version of the {library GPL}. It is numbered 2 because it goes "
        "with version 2 of the ordinary GPL."
    ),
    "LGPL-2.1": (
        "This is the first released version of the {Lesser GPL}. It also counts as the successor "
        "of the GNU Library Public License, version 2, hence the version number 2.1."
    ),
    "LGPL-3.0": (
        "This version of the {GNU Lesser General Public License} incorporates the terms and "
        "conditions of {version 3} of the GNU General Public License, supplemented by the "
        "additional permissions listed below."
    ),
}
_CC_PASSAGE = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the "
    "terms and conditions of this {Creative Commons %s 4.0} International Public License"
)


def _license_name_phrases() -> Iterator[tuple[str, str]]:
    """Yield (SPDX ID, phrase) pairs for the license names that follow "under" in a notice."""
    for spdx, names in _FULL_NAMES.items():
        yield from ((spdx, name) for name in names)
    for family, (versions, names) in _FAMILIES.items():
        for name in (*names, *(f"the terms of {name}" for name in names)):
            yield family, name
            # Only an abbreviation takes its version without a space, as in GPLv3.
            separators = [" version ", " v", " ", *["v"] * name.endswith(family)]
            for version in versions:
                number = version.removesuffix(".0")
                yield from (
                    (f"{family}-{version}", name + sep + number) for sep in separators
                )
    for code, terms in _CC_VARIANTS.items():
        spellings = dict.fromkeys([terms, terms.replace("NoDerivatives", "NoDerivs")])
        full_names = [
            f"{a} Creative Commons {name}" for a in ("a", "the") for name in spellings
        ]
        for name in (f"CC {code}", *full_names):
            yield f"CC-{code}", name
            yield from ((f"CC-{code}-{v}", f"{name} {v}") for v in _CC_VERSIONS)


def _spdx_identifiers() -> Iterator[tuple[str, str]]:
    """Yield templates for each license as the first or a later operand of an SPDX expression."""
    for spdx in dict.fromkeys(spdx for spdx, _ in _license_name_phrases()):
        is_gnu = (
            spdx.partition("-")[0] in ("AGPL", "GFDL", "GPL", "LGPL") and "-" in spdx
        )
        for variant in (
            (spdx, f"{spdx}-only", f"{spdx}-or-later") if is_gnu else (spdx,)
        ):
            for prefix in (
                "SPDX-License-Identifier:",
                f"{CONTINUATION_MARKER} OR",
                f"{CONTINUATION_MARKER} AND",
            ):
                yield spdx, f"{prefix} {variant}"


NOTICES: tuple[tuple[str, str], ...] = (
    *_GRANTS.items(),
    *_OPENINGS.items(),
    *_PASSAGES.items(),
    *((f"CC-{code}-4.0", _CC_PASSAGE % terms) for code, terms in _CC_VARIANTS.items()),
    *((spdx, f"{{under {name}}}") for spdx, name in _license_name_phrases()),
    *_spdx_identifiers(),
)
