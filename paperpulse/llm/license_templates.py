"""Default templates for matching license names, notices and grants."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A labelled pattern in SPDX markup. ``is_mention`` is true if it only names a license."""

    label: str
    markup: str
    is_mention: bool = False


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _wildcard(name: str) -> str:
    return f'<<var;name="{name}";match=".+">>'


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


def _version(major: int, minor: int = 0) -> str:
    major_pattern = _one_of(f"version {major}", f"v {major}", f"v{major}", f"{major}")
    return f"{major_pattern}.{minor or _optional('0')}"


_LICENSE = _one_of("license", "licence")
_LICENSED_UNDER = (
    f"{_one_of('licensed', 'licenced', 'released', 'distributed', 'published', 'available')} under "
    f"{_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
)
_SPDX_TAG = "SPDX-License-Identifier:"


def _gnu_templates(label: str, name: str, major: int, minor: int = 0) -> list[Template]:
    title = f"GNU {name} Public {_LICENSE}"
    publisher = _optional(
        f"as published by the Free Software Foundation, {_optional('either')}"
    )
    version = _version(major, minor)
    return [
        Template(label, f"{_LICENSED_UNDER} {title} {publisher} {version}"),
        Template(
            label,
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"{title} {publisher} {version}",
        ),
    ]


def _creative_commons_template(code: str, name: str) -> Template:
    title = _one_of(
        f"CC {code}", f"Creative Commons {code}", f"Creative Commons {name}"
    )
    return Template(
        f"cc-{code.lower()}-4.0", f"{_LICENSED_UNDER} {title} {_version(4)}"
    )


_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_optional("1.")} Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
    {_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""

MENTIONS = (
    Template("gpl", "GNU General Public License", is_mention=True),
    Template("apache", "Apache License", is_mention=True),
    Template("cc-by", "CC BY", is_mention=True),
    Template("mit", "MIT License", is_mention=True),
)

# Standard notices for common licenses, and the grant clauses from their published texts.
_NOTICES = (
    Template(
        "apache-2.0", f"{_LICENSED_UNDER} Apache {_optional(_LICENSE)} {_version(2)}"
    ),
    *_gnu_templates("gpl-2.0", "General", 2),
    *_gnu_templates("gpl-3.0", "General", 3),
    *_gnu_templates("lgpl-2.1", "Lesser General", 2, 1),
    *_gnu_templates("lgpl-3.0", "Lesser General", 3),
    *_gnu_templates("agpl-3.0", "Affero General", 3),
    _creative_commons_template("BY", "Attribution"),
    _creative_commons_template("BY-SA", "Attribution-ShareAlike"),
    _creative_commons_template("BY-ND", "Attribution-NoDerivatives"),
    _creative_commons_template("BY-NC", "Attribution-NonCommercial"),
    _creative_commons_template("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons_template("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    Template("cc0-1.0", f"{_LICENSED_UNDER} {_optional('Creative Commons')} CC0"),
    Template("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template(
        "mit",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
        {_wildcard("work")}, to deal in {_wildcard("work")} without restriction, including
        {_optional("without limitation")} the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies""",
    ),
    Template(
        "isc",
        f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies.""",
    ),
    Template("bsd-2-clause", f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED"),
    Template(
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} {_optional("3.")} Neither the name of {_wildcard("holder")} may be used to
        endorse or promote products derived from this software without specific prior written
        permission.""",
    ),
    Template(
        "mpl-2.0",
        f"is subject to the terms of the Mozilla Public {_LICENSE}, {_version(2)}",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = (
    *MENTIONS,
    *_NOTICES,
    *(
        Template(label, f"{_SPDX_TAG} {label}")
        for label in sorted({t.label for t in _NOTICES})
    ),
    Template(
        "all-rights-reserved",
        f"{_optional('Copyright ' + _wildcard('holder'))} All rights reserved.",
    ),
)
