"""String expressions for splitting and normalising names and other user-entered text."""

from __future__ import annotations


def first_name(name: str) -> str:
    """Extract the text before the first space, or the whole name if it has no space."""
    return f"substring_index({name}, ' ', 1)"


def last_name(name: str) -> str:
    """Extract the text after the first space, or null if the name has no space."""
    return f"IF(instr({name}, ' ') > 0, substr({name}, instr({name}, ' ') + 1), NULL)"


def has_two_parts(name: str) -> str:
    """Check whether the name contains exactly one space."""
    return f"(length({name}) - length(replace({name}, ' ', '')) = 1)"


def lower_case(text: str) -> str:
    """Lowercase text using Unicode rules, regardless of system locale or session collation."""
    return f"java_method('org.apache.commons.lang3.StringUtils', 'toRootLowerCase', {text})"


def normalize_name(name: str) -> str:
    """Normalise a non-null name: apply Unicode NFKC, lowercase, then collapse and trim spaces.

    Spark has no normalisation function, but it bundles ICU, so this runs entirely in the JVM.
    """
    nfkc_name = f"java_method('com.ibm.icu.text.Normalizer', 'compose', {name}, true)"
    return f"trim(regexp_replace({lower_case(nfkc_name)}, ' +', ' '))"
