"""Generate synthetic person names for a given gender and script."""

import unicodedata
from dataclasses import dataclass
from random import Random

FEMALE, MALE, GIVEN, FAMILY = NAME_KINDS = (
    "female_name",
    "male_name",
    "given_name",
    "family_name",
)


@dataclass(frozen=True)
class Script:
    """Common given names in a script, plus the letters and suffixes used to generate new names.

    Family names use the ``family`` suffix, or ``female_family`` if the original name ends in one
    of the letters in ``female_marks``.
    """

    female: str
    male: str
    consonants: str
    vowels: str
    female_ending: str
    male_ending: str
    family: str
    female_family: str = ""
    female_marks: str = ""


SCRIPTS = {
    "LATIN": Script(
        female="Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily"
        " Emma Fatima Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret"
        " Maria María Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan"
        " Ursula",
        male="Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans"
        " Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel"
        " Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang",
        consonants="bcdfghjklmnprstvz",
        vowels="aeiou",
        female_ending="na",
        male_ending="ro",
        family="son",
    ),
    "CYRILLIC": Script(
        female="Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        consonants="бвгдзклмнпрстфш",
        vowels="аеиоу",
        female_ending="на",
        male_ending="слав",
        family="нов",
        female_family="нова",
        female_marks="ая",
    ),
    "GREEK": Script(
        female="Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
        male="Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης",
        consonants="βγδζθκλμνπρτφχ",
        vowels="αεηιο",
        female_ending="νία",
        male_ending="λής",
        family="πουλος",
        female_family="πούλου",
        female_marks="αηήυύ",
    ),
    "ARABIC": Script(
        female="خديجة زينب عائشة فاطمة ليلى مريم",
        male="إبراهيم إسماعيل عبدالله محمد مصطفى يوسف",
        consonants="بتجحدرزسشفقكلمن",
        vowels="اوي",
        female_ending="نة",
        male_ending="دان",
        family="راوي",
    ),
    "DEVANAGARI": Script(
        female="अंजलि अनीता दीपिका नेहा प्रिया सुनीता",
        male="अमित मनोज राजेश राहुल संजय सुरेश",
        consonants="कगचजतदनपबमरलवस",
        vowels="ािुे",
        female_ending="ता",
        male_ending="श",
        family="कर",
    ),
    "HEBREW": Script(
        female="אסתר לאה מיכל נועה רבקה רחל",
        male="אברהם אליהו בנימין יוסף יעקב שמואל",
        consonants="בגדזלמנסרשת",
        vowels="וי",
        female_ending="לה",
        male_ending="אל",
        family="מן",
    ),
}

# Unicode groups the letters of a script together, usually in blocks of this many code points.
_UNICODE_BLOCK_SIZE = 128


def sample_same_script_letter(letter: str, rng: Random) -> str:
    """Sample a lowercase letter from the same script, even if the script is not in ``SCRIPTS``.

    The result has an uppercase form if ``letter`` does.
    """

    def get_properties(character: str) -> list[str]:
        return [
            _script_name(character),
            *map(unicodedata.category, character + character.upper()),
        ]

    if script := SCRIPTS.get(_script_name(letter)):
        return rng.choice([*filter(str.isalpha, script.consonants + script.vowels)])
    while True:
        candidate = chr(
            ord(letter) // _UNICODE_BLOCK_SIZE * _UNICODE_BLOCK_SIZE
            + rng.randrange(_UNICODE_BLOCK_SIZE)
        )
        if get_properties(candidate) == get_properties(letter):
            return candidate.lower()


def generate_name(kind: str, original: str, attempt: int, rng: Random) -> str:
    """Generate a lowercase name in the same script as ``original``.

    Early attempts at a given name return a common one. Other names are synthetic and get longer as
    ``attempt`` increases. Scripts not in ``SCRIPTS`` fall back to a random sequence of letters.
    """
    script = SCRIPTS.get(_script_name(original[0]))
    if script is None:
        return "".join(
            sample_same_script_letter(original[0], rng)
            for _ in range(len(original) + attempt // 16)
        )
    if kind == GIVEN:
        kind = rng.choice([FEMALE, MALE])
    if kind == FAMILY:
        suffix = (
            script.female_family
            if original[-1] in script.female_marks
            else script.family
        )
    elif attempt < 5:
        return rng.choice(
            (script.female if kind == FEMALE else script.male).split()
        ).lower()
    else:
        suffix = script.female_ending if kind == FEMALE else script.male_ending
    syllables = range(2 + attempt // 16)
    stem = "".join(
        rng.choice(script.consonants) + rng.choice(script.vowels) for _ in syllables
    )
    return stem + suffix


def _script_name(character: str) -> str:
    return unicodedata.name(character, "LATIN").split()[0]
