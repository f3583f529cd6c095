"""Normalize email addresses and phone numbers, and detect or mask them in free text."""

from __future__ import annotations

from tablewash.functions.sql import Sql, literal
from tablewash.functions.text import matches

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
# Anchor each match to the start of a run of local-part characters or to the end of the previous match. This
# keeps the search linear on a long run without an @.
_EMAIL_IN_TEXT = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}"

# A maximal run of 10 to 15 digits, with up to two spaces, hyphens or closing parentheses between adjacent digits.
_NEXT_DIGIT = "[ )-]{0,2}[0-9]"
_PHONE_IN_TEXT = (
    rf"[0-9](?<![0-9]{_NEXT_DIGIT})(?:{_NEXT_DIGIT}){{9,14}}+(?!{_NEXT_DIGIT})"
)


def standard_email(text: Sql) -> Sql:
    """Trim and lowercase an email address; null unless it has a local part, one @, a dot after it and no spaces."""
    return f"IF({matches(f'trim({text})', r'[^@ ]+@[^@ .]*\.[^@ ]*')}, lower(trim({text})), NULL)"


def email_key(text: Sql) -> Sql:
    """Return the normalized match key of an email address. Any string with an @ is accepted, valid or not."""
    return f"IF(contains({text}, '@'), lower(trim({text})), NULL)"


def standard_phone(text: Sql) -> Sql:
    """Normalize a phone number to its ASCII digits; null unless 10 to 15 digits remain."""
    digits = f"regexp_replace({text}, '[^0-9]+', '')"
    return f"IF(length({digits}) BETWEEN 10 AND 15, {digits}, NULL)"


def count_emails(text: Sql) -> Sql:
    """Count the email addresses in ``text``."""
    return (
        f"IF(contains({text}, '@'), regexp_count({text}, {literal(_EMAIL_IN_TEXT)}), 0)"
    )


def count_phones(text: Sql) -> Sql:
    """Count the phone numbers in ``text``."""
    return f"coalesce(regexp_count({text}, {literal(_PHONE_IN_TEXT)}), 0)"


def mask_emails(text: Sql) -> Sql:
    """Replace each email address in ``text`` with ``[EMAIL]``."""
    return f"regexp_replace({text}, {literal(_EMAIL_IN_TEXT)}, '[EMAIL]')"


def mask_phones(text: Sql) -> Sql:
    """Replace each phone number in ``text``, including a leading plus sign or parenthesis, with ``[PHONE]``."""
    return f"regexp_replace({text}, {literal('[+(]?' + _PHONE_IN_TEXT)}, '[PHONE]')"
