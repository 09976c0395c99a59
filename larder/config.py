"""Settings of the end-to-end job, checked on the driver before any read.

The rules are those of :mod:`larder.operators.settings` (which checks a whole
table of submitted documents on Spark); this module checks the one document
a job run is given and turns it into typed settings.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from larder.functions.difficulty import Thresholds
from larder.functions.durations import AVAILABLE_FUNCTIONS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class SettingsError(ValueError):
    """A settings document failed a check; ``code`` names the first failure."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


@dataclass(frozen=True)
class JobSettings:
    uri: str
    load_path: str
    clean: bool = True
    term: str = "beef"
    thresholds: Thresholds = field(default_factory=Thresholds)
    functions: tuple[str, ...] = ("tominutes",)


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise SettingsError("duplicate_key", "an object repeats a key")
    return dict(pairs)


def _is_int(value) -> bool:
    return type(value) is int and INT_MIN <= value <= INT_MAX


def parse_settings(text: str) -> JobSettings:
    """Check a settings document and return typed settings.

    Raises :class:`SettingsError` with the first failing code.
    """
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError) as exc:
        raise SettingsError("not_json", str(exc)) from None
    if not isinstance(doc, dict):
        raise SettingsError("not_json", "not a JSON object")
    # Parsed again only once it is known to be JSON, so that a document that
    # is both broken and repetitive reports not_json first.
    return settings_from_dict(json.loads(text, object_pairs_hook=_no_duplicates))


def settings_from_dict(doc: dict) -> JobSettings:
    """Check an already parsed settings object (sections, keys, types) and build :class:`JobSettings`."""
    sections = {}
    for name in ("extract", "transform", "load"):
        if not isinstance(doc.get(name), dict):
            raise SettingsError("missing_section", f"section {name} absent or not an object")
        sections[name] = doc[name]
    extract, transform, load = sections["extract"], sections["transform"], sections["load"]
    for section, key in (("extract", "uri"), ("load", "load_path")):
        value = sections[section].get(key)
        if not isinstance(value, str) or value == "":
            raise SettingsError("missing_key", f"{section}.{key} absent, not a string or empty")
    if "ingredient" in transform and not isinstance(transform["ingredient"], str):
        raise SettingsError("bad_ingredient", "transform.ingredient is not a string")
    limits = {}
    for key in ("easy_threshold", "medium_threshold", "hard_threshold"):
        if key in transform:
            if not _is_int(transform[key]):
                raise SettingsError("bad_threshold", f"transform.{key} is not an INT")
            limits[key.split("_")[0]] = transform[key]
    functions = transform.get("udfs_required", ["tominutes"])
    if not isinstance(functions, list) or not all(
        isinstance(f, str) and f in AVAILABLE_FUNCTIONS for f in functions
    ):
        raise SettingsError("bad_function", "udfs_required must list only tominutes")
    clean = extract.get("clean", True)
    if clean not in (True, False, "True", "False") or type(clean) not in (bool, str):
        raise SettingsError("bad_clean", "extract.clean must be true, false, 'True' or 'False'")
    return JobSettings(
        uri=extract["uri"],
        load_path=load["load_path"],
        clean=clean in (True, "True"),
        term=transform.get("ingredient", "beef"),
        thresholds=Thresholds(**limits),
        functions=tuple(functions),
    )
