"""Notices, headers and full texts of public licences, under their SPDX names."""

from __future__ import annotations

from importlib.resources import files

PERMIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
MIT_TEXT = PERMIT + """ and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
REDISTRIBUTE = "Redistribution and use in source and binary forms, with or without modification, are permitted"
BSD_2 = REDISTRIBUTE + """ provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_3 = BSD_2 + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
AS_IS = " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.""" + AS_IS
ZERO_BSD = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted." + AS_IS
ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions: The origin of this software must not be misrepresented"""
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit
the Software, and to prepare derivative works of the Software"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at"""
FREE = "This program is free software: you can redistribute it"

# The names by which notices call a licence.
NAMES = {
    "Apache-1.1": ["Apache License 1.1"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD License", "BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT"],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "Zlib": ["zlib License"],
}
GNU = {"GPL": ("General", ("1.0", "2.0", "3.0")), "LGPL": ("Lesser General", ("2.1", "3.0")),
       "AGPL": ("Affero General", ("3.0",)), "GFDL": ("Free Documentation", ("1.2", "1.3"))}
CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _all_notices() -> dict[str, list[str]]:
    found = {
        "0BSD": [ZERO_BSD], "Apache-2.0": [APACHE], "BSD-2-Clause": [BSD_2], "BSD-3-Clause": [REDISTRIBUTE, BSD_3], "BSL-1.0": [BOOST],
        "GPL-3.0": [f"{FREE} under the terms of the GNU General Public License"], "ISC": [ISC], "MIT": [PERMIT, MIT_TEXT],
        "MPL-2.0": [MPL], "Zlib": [ZLIB],
        "Unlicense": ["This is free and unencumbered software released into the public domain"],
    }
    names = {k: list(v) for k, v in NAMES.items()}
    for short, (kind, versions) in GNU.items():
        full = f"GNU {kind} {'' if short == 'GFDL' else 'Public '}License"
        for v in versions:
            names[f"{short}-{v}"] = [f"{full} {v}", f"{short} {v}", f"GNU {short} {v}"]
            by = f"under the terms of the {full} as published by the Free Software Foundation"
            found[f"{short}-{v}"] = found.get(f"{short}-{v}", []) + [
                f"{FREE} and/or modify it {by}, either version {v} of the License, or (at your option) any later version",
                f"{by}; version {v}", f"under the terms of version {v} of the {full}"]
    for code, words in CREATIVE.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{code}-{v}"] = [f"CC {code} {v}", f"Creative Commons {words} {v}"]
            found[f"CC-{code}-{v}"] = [f"creativecommons.org/licenses/{code}/{v}",
                                       f"This work is licensed under a Creative Commons {words} {v} International License"]
    for license, group in names.items():
        forms = [form.format(n) for n in group for form in ("Licensed under {}", "Licensed under the {}", "License: {}")]
        forms += [form.format(n) for n in group if "License" in n for form in
                  ("Released under the {}", "under the terms of the {}", "{} Copyright (c)")]
        found[license] = found.get(license, []) + forms
    return found


NOTICES = _all_notices()


def full_texts() -> dict[str, str]:
    """The long licences as their publishers word them."""
    folder = files("kestrel.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name)}
