"""Signature rules for license texts, in order of priority.

Each license has its label, a keyword that every mention holds, and patterns of its name in lower
case. The statements below wrap each name, which gives a few hundred rules. ``_`` in a pattern
stands for whatever separates two words, and ``~`` for up to ``CLAUSE_BYTES`` bytes of anything.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Phrases that always count, whatever other rules find: label and words.
PHRASES = (("apache", "apache license"), ("gpl", "general public license"), ("mit", "mit license"))

#: label, keyword, name patterns; more specific names stand before the families they belong to.
NAMES = (
    ("agpl-3.0", "affero", "gnu_affero_general_public_license(?:_(?:version|v))?_3(?:_0)?"),
    ("agpl", "affero", "affero_general_public_license"),
    ("agpl-3.0", "agpl", "agpl_?v?3(?:_0)?"),
    ("agpl", "agpl", "agpl"),
    ("lgpl-2.1", "lesser", "lesser_general_public_license(?:_(?:version|v))?_2_1"),
    ("lgpl-3.0", "lesser", "lesser_general_public_license(?:_(?:version|v))?_3(?:_0)?"),
    ("lgpl", "lesser", "lesser_general_public_license"),
    ("lgpl-2.0", "library", "library_general_public_license"),
    ("lgpl-2.1", "lgpl", "lgpl_?v?2_1"),
    ("lgpl-3.0", "lgpl", "lgpl_?v?3(?:_0)?"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl-2.0", "general", "general_public_license(?:_(?:version|v))?_2(?:_0)?"),
    ("gpl-3.0", "general", "general_public_license(?:_(?:version|v))?_3(?:_0)?"),
    ("gpl-2.0", "gpl", "gpl_?v?2(?:_0)?"),
    ("gpl-3.0", "gpl", "gpl_?v?3(?:_0)?"),
    ("gpl", "gpl", "gnu_gpl"),
    ("gfdl", "documentation", "free_documentation_license"),
    ("apache-1.1", "apache", "apache(?:_software)?_license(?:_(?:version|v))?_1_1"),
    ("apache-2.0", "apache", "apache(?:_software)?_license(?:_(?:version|v))?_2(?:_0)?"),
    ("apache-2.0", "apache", "apache_2(?:_0)?"),
    ("mit", "mit", "mit(?:_expat)?_license"),
    ("mit", "expat", "expat_license"),
    ("mit-0", "attribution", "mit_no_attribution"),
    ("bsd-2-clause", "bsd", "(?:bsd_2_clause|2_clause_bsd|simplified_bsd)(?:_license)?"),
    ("bsd-3-clause", "bsd", "(?:bsd_3_clause|3_clause_bsd|new_bsd|modified_bsd)(?:_license)?"),
    ("bsd-4-clause", "bsd", "(?:bsd_4_clause|4_clause_bsd|original_bsd)(?:_license)?"),
    ("0bsd", "bsd", "(?:0bsd|zero_clause_bsd)"),
    ("bsd", "bsd", "bsd(?:_style)?_license"),
    ("isc", "isc", "isc_license"),
    ("mpl-1.1", "mozilla", "mozilla_public_license(?:_(?:version|v))?_1_1"),
    ("mpl-2.0", "mozilla", "mozilla_public_license(?:_(?:version|v))?_2(?:_0)?"),
    ("mpl", "mozilla", "mozilla_public_license"),
    ("mpl-2.0", "mpl", "mpl_?v?2_0"),
    ("epl-1.0", "eclipse", "eclipse_public_license(?:_(?:version|v))?_1(?:_0)?"),
    ("epl-2.0", "eclipse", "eclipse_public_license(?:_(?:version|v))?_2(?:_0)?"),
    ("epl", "eclipse", "eclipse_public_license"),
    ("cddl-1.0", "common", "common_development_and_distribution_license"),
    ("cpl-1.0", "common", "common_public_license"),
    ("eupl-1.2", "european", "european_union_public_licen[cs]e"),
    ("artistic-2.0", "artistic", "artistic_license(?:_2_0)?"),
    ("zlib", "zlib", "zlib(?:_libpng)?_license"),
    ("bsl-1.0", "boost", "boost_software_license"),
    ("unlicense", "unlicense", "(?:the_)?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl-1.1", "sil", "sil_open_font_license"),
    ("psf-2.0", "python", "python_software_foundation_license"),
    ("postgresql", "postgresql", "postgresql_license"),
    ("openssl", "openssl", "openssl_license"),
    ("ms-pl", "microsoft", "microsoft_public_license"),
    ("ms-rl", "microsoft", "microsoft_reciprocal_license"),
    ("odbl-1.0", "database", "open_database_license"),
    ("cc0-1.0", "cc0", "cc0(?:_1_0)?"),
    ("cc-by-nc-nd", "cc", "cc_by_nc_nd(?:_[1-4]_[05])?"),
    ("cc-by-nc-sa", "cc", "cc_by_nc_sa(?:_[1-4]_[05])?"),
    ("cc-by-nc", "cc", "cc_by_nc(?:_[1-4]_[05])?"),
    ("cc-by-nd", "cc", "cc_by_nd(?:_[1-4]_[05])?"),
    ("cc-by-sa", "cc", "cc_by_sa(?:_[1-4]_[05])?"),
    ("cc-by", "cc", "cc_by(?:_[1-4]_[05])?"),
    ("cc-by-nc", "commons", "creative_commons_attribution_noncommercial"),
    ("cc-by-sa", "commons", "creative_commons_attribution_share_?alike"),
    ("cc-by", "commons", "creative_commons_attribution"),
    ("public-domain", "public", "public_domain"),
)

#: label, keyword and SPDX id, which is also the license's short name; longer ids stand before those they begin with.
IDS = (
    ("agpl-3.0", "agpl", "agpl_3_0(?:_only|_or_later)?"),
    ("lgpl-2.0", "lgpl", "lgpl_2_0(?:_only|_or_later)?"),
    ("lgpl-2.1", "lgpl", "lgpl_2_1(?:_only|_or_later)?"),
    ("lgpl-3.0", "lgpl", "lgpl_3_0(?:_only|_or_later)?"),
    ("gpl-2.0", "gpl", "gpl_2_0(?:_only|_or_later)?"),
    ("gpl-3.0", "gpl", "gpl_3_0(?:_only|_or_later)?"),
    ("gfdl", "gfdl", "gfdl_1_[123](?:_only|_or_later)?"),
    ("apache-1.1", "apache", "apache_1_1"),
    ("apache-2.0", "apache", "apache_2_0"),
    ("mit-0", "mit", "mit_0"),
    ("mit", "mit", "mit"),
    ("0bsd", "0bsd", "0bsd"),
    ("bsd-2-clause", "bsd", "bsd_2_clause"),
    ("bsd-3-clause", "bsd", "bsd_3_clause"),
    ("bsd-4-clause", "bsd", "bsd_4_clause"),
    ("isc", "isc", "isc"),
    ("mpl-1.1", "mpl", "mpl_1_1"),
    ("mpl-2.0", "mpl", "mpl_2_0"),
    ("epl-1.0", "epl", "epl_1_0"),
    ("epl-2.0", "epl", "epl_2_0"),
    ("cddl-1.0", "cddl", "cddl_1_0"),
    ("cpl-1.0", "cpl", "cpl_1_0"),
    ("eupl-1.2", "eupl", "eupl_1_2"),
    ("artistic-2.0", "artistic", "artistic_2_0"),
    ("zlib", "zlib", "zlib"),
    ("bsl-1.0", "bsl", "bsl_1_0"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl-1.1", "ofl", "ofl_1_1"),
    ("psf-2.0", "psf", "psf_2_0"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("ms-pl", "ms", "ms_pl"),
    ("ms-rl", "ms", "ms_rl"),
    ("odbl-1.0", "odbl", "odbl_1_0"),
    ("cc0-1.0", "cc0", "cc0_1_0"),
    ("cc-by-nc-nd", "cc", "cc_by_nc_nd_[1-4]_[05]"),
    ("cc-by-nc-sa", "cc", "cc_by_nc_sa_[1-4]_[05]"),
    ("cc-by-nc", "cc", "cc_by_nc_[1-4]_[05]"),
    ("cc-by-nd", "cc", "cc_by_nd_[1-4]_[05]"),
    ("cc-by-sa", "cc", "cc_by_sa_[1-4]_[05]"),
    ("cc-by", "cc", "cc_by_[1-4]_[05]"),
)
_ANY_ID = "(?:" + "|".join(words for _, _, words in IDS) + ")"

#: Certainty, keyword (none: that of the license) and the words around an id: a tag, a further license in it, a grant.
ID_STATEMENTS = (
    (1.0, "spdx", "spdx_license_identifier_{}"),
    (1.0, "spdx", _ANY_ID + "_(?:or|and)_{}"),
    (0.95, None, "(?:licen[cs]ed|released|distributed|published|available|covered|provided)_under_(?:the_)?(?:terms_of_)?(?:the_)?{}"),
)

#: How sure a statement is, its name, and the words around a license name, most certain first.
STATEMENTS = (
    (1.0, "tag", "spdx_license_identifier_{}"),
    (0.95, "grant", "(?:licen[cs]ed|released|distributed|published|available|covered|provided)_(?:under|by)_(?:the_)?(?:terms_of_)?(?:the_)?(?:gnu_)?{}"),
    (0.9, "notice", "(?:subject_to|see|under)_(?:the_)?(?:terms_of_)?(?:the_)?(?:gnu_)?{}(?:_for_(?:more_)?details)?"),
    (0.7, "name", "{}"),
)

#: The words that all BSD texts begin with.
_BSD = "redistribution_and_use_in_source_and_binary_forms_with_or_without_modification"
#: Label of texts that only reserve all rights. License texts say so too, so it counts only where nothing else is found.
RESERVED = "proprietary"

#: Sentences that stand in the license texts themselves: label, keyword, pattern, certainty. BSD texts differ in
#: the clauses that follow their first words; the rule for their family comes last.
SENTENCES = (
    ("bsd-4-clause", "advertising", _BSD + "~all_advertising_materials_mentioning_features(?:~neither_the_name|~endorse_or_promote)?", 0.95),
    ("bsd-3-clause", "endorse", _BSD + "~(?:neither_the_names?|endorse_or_promote)", 0.95),
    ("bsd-2-clause", "redistribution", _BSD + "~provided_with_the_distribution_this_software_is_provided", 0.95),
    ("mit", "permission", "permission_is_hereby_granted_free_of_charge_to_any_person_obtaining_a_copy", 0.95),
    ("isc", "permission", "permission_to_use_copy_modify_and_?(?:or)?_distribute_this_software_for_any_purpose", 0.95),
    ("bsd", "redistribution", _BSD, 0.95),
    ("gpl", "redistribute", "you_can_redistribute_it_and_or_modify_it_under_the_terms_of_the_gnu_general_public_license", 0.95),
    ("unlicense", "encumbered", "free_and_unencumbered_software_released_into_the_public_domain", 0.95),
    ("zlib", "altered", "altered_source_versions_must_be_plainly_marked_as_such", 0.95),
    ("bsl-1.0", "boost", "boost_org_license_1_0", 0.9),
    (RESERVED, "reserved", "all_rights_reserved", 0.5),
)

#: Enough for two clauses of a BSD text, but not for the rest of it and another license.
CLAUSE_BYTES = 800

_WORD, _GAP = rb"[0-9a-z\x80-\xff]", rb"[^0-9a-z\x80-\xff]+"


@dataclass(frozen=True)
class Rule:
    """A pattern over lower-case UTF-8 bytes; a lower priority number wins."""

    priority: int
    label: str
    keyword: bytes
    certainty: float
    pattern: re.Pattern


def _compiled(words: str) -> re.Pattern:
    between = words.encode().replace(b"_?", rb"[^0-9a-z\x80-\xff]*").replace(b"_", _GAP).replace(b"~", rb"[\s\S]{0,%d}?" % CLAUSE_BYTES)
    return re.compile(rb"(?<!" + _WORD + rb")" + between + rb"(?!" + _WORD + rb")")


def phrase_patterns() -> list[tuple[str, bytes, re.Pattern]]:
    """Label, keyword and pattern of the phrases that always count."""
    return [(label, words.split()[0].encode(), _compiled(words.replace(" ", "_"))) for label, words in PHRASES]


def all_rules() -> list[Rule]:
    """Sentences first, then each statement for all ids, and then for all names."""
    listed = [(label, keyword, words, certainty) for label, keyword, words, certainty in SENTENCES]
    listed += [(label, own or keyword, around.replace("{}", name), sure) for sure, own, around in ID_STATEMENTS for label, keyword, name in IDS]
    listed += [(label, keyword, around.format(name), sure) for sure, _, around in STATEMENTS for label, keyword, name in NAMES]
    return [Rule(i, label, keyword.encode(), sure, _compiled(words)) for i, (label, keyword, words, sure) in enumerate(listed)]
