"""Latin, Cyrillic and Greek name data for detecting personal names and generating synthetic ones."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple


class Script(NamedTuple):
    """Lowercase name data for one script. The dictionaries are keyed by name kind."""

    common: dict[str, list[str]]
    endings: dict[str, list[str]]
    consonants: str
    vowels: str


def _group_names_by_kind(female: str, male: str, family: str) -> dict[str, list[str]]:
    return {
        "female_name": female.split(),
        "male_name": male.split(),
        "family_name": family.split(),
    }


# Common names per script, plus the suffixes and letters used to generate synthetic names.
SCRIPTS = {
    "LATIN": Script(
        _group_names_by_kind(
            female="alice amelia anna barbara camille carmen catherine claire elena elizabeth emily emma fatima hannah"
            " helen isabel jane jennifer jessica julia karen laura linda lucia margaret maria marie mary monika"
            " olivia patricia priya sabine sarah sofia sophie susan ursula",
            male="ahmed alexander andreas andrew antonio carlos charles daniel david francisco george hans henry"
            " jacques james javier john jose joseph juan klaus lucas manuel matthew michael miguel mohammed"
            " nicolas oliver paul peter pierre richard robert stefan thomas william wolfgang",
            family="adams becker bernard brown clark davis dubois fernandez fischer garcia gonzalez hoffmann johnson"
            " jones keller laurent lopez martinez miller moreau patel rodriguez rossi sanchez schmidt schneider"
            " smith taylor wagner walker weber wilson",
        ),
        _group_names_by_kind(
            female="ina ella ette issa",
            male="ert ando ius old",
            family="son mann ez ford",
        ),
        consonants="bcdfghjklmnprstvwz",
        vowels="aeiou",
    ),
    "CYRILLIC": Script(
        _group_names_by_kind(
            female="анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            male="александр алексей андрей владимир дмитрий иван игорь максим михаил николай павел сергей",
            family="волков волкова иванов иванова кузнецов кузнецова петров петрова смирнов смирнова",
        ),
        _group_names_by_kind(
            female="ина ана ия",
            male="ий слав мир",
            family="ов ова ев ева ин ина ский ская енко",
        ),
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
    ),
    "GREEK": Script(
        _group_names_by_kind(
            female="αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
            male="γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
            family="γεωργίου νικολάου οικονόμου παπαδόπουλος παπαδοπούλου",
        ),
        _group_names_by_kind(
            female="ία ίνη ούλα", male="ος ης ας", family="όπουλος οπούλου άκης άκη ίου"
        ),
        consonants="βγδκλμνπρτφ",
        vowels="αειου",
    ),
}

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Words that are often capitalised next to a name, as in headings, without being part of it.
NAME_STOPWORDS = "And At But For From He In Is It Of On Or She That The They This To Was We With".split()

# Maps each known given name to its kind.
GIVEN_NAMES = {
    name: kind
    for script in SCRIPTS.values()
    for kind in ("female_name", "male_name")
    for name in script.common[kind]
}


def get_script(letter: str) -> Script | None:
    return SCRIPTS.get(unicodedata.name(letter, "").partition(" ")[0])
