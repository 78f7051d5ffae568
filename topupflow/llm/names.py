"""Personal names by script and gender: common names for detection, and components for generating surrogates."""

from collections.abc import Mapping
from dataclasses import dataclass

import regex

FEMALE, MALE, UNSTATED = "f", "m", "x"


@dataclass(frozen=True)
class Script:
    """A script's name data as space-separated lists. Generated names are consonant-vowel syllables plus a suffix."""

    given_names: Mapping[str, str]
    surnames: str
    consonants: str
    vowels: str
    given_endings: Mapping[str, str]
    surname_endings: str


LATIN = Script(
    given_names={
        FEMALE: "Alice Amelia Ana Anna Barbara Camille Carmen Charlotte Chloé Claire Claudia Elena Elizabeth Emily "
        "Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katrin Laura Linda Lisa Lucía Margaret "
        "Maria María Marie Mary Monika Nancy Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula",
        MALE: "Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David Diego François "
        "George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel "
        "Mohammed Nicolas Oliver Pablo Paul Peter Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang",
        UNSTATED: "Alex Casey Jamie Robin Sam",
    },
    surnames="Becker Bennett Dubois Fischer Foster Herrera Lambert Moreau Navarro Porter Richter Romero Sullivan Walsh",
    consonants="b c d f g h k l m n p r s t v",
    vowels="a e i o u",
    given_endings={
        FEMALE: "na lia ra ssa tte",
        MALE: "no rio bert lo mund",
        UNSTATED: "n l ry",
    },
    surname_endings="ley ton man rez ner son rd",
)
CYRILLIC = Script(
    given_names={
        FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей",
        UNSTATED: "Женя Саша",
    },
    surnames="Волков Зайцев Козлов Лебедев Морозов Новиков Орлов Соколов",
    consonants="б в г д з к л м н п р с т",
    vowels="а е и о у",
    given_endings={FEMALE: "на лия ра", MALE: "мир слав дор", UNSTATED: "ша ня"},
    surname_endings="нов лев кин",
)
GREEK = Script(
    given_names={
        FEMALE: "Αικατερίνη Άννα Βασιλική Ειρήνη Ελένη Μαρία Σοφία",
        MALE: "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        UNSTATED: "Άλεξ",
    },
    surnames="Αντωνίου Βασιλείου Γεωργίου Δημητρίου Νικολάου Οικονόμου",
    consonants="β γ δ κ λ μ ν π ρ σ τ",
    vowels="α ε ι ο",
    given_endings={FEMALE: "νία λένη ρίνα", MALE: "νός λής ρέας", UNSTATED: "ς"},
    surname_endings="νίου λάου ρίου",
)
HAN = Script(
    given_names={
        FEMALE: "芳 娜 静 丽 秀 婷 玲 燕 梅 慧",
        MALE: "伟 强 磊 军 勇 杰 涛 刚 鹏 斌",
        UNSTATED: "宁 安 晨 文 华 清",
    },
    surnames="王 李 张 刘 陈 杨 黄 赵 吴 周 徐 孙 马 朱 胡 郭 何 林 罗 郑",
    consonants="",
    vowels="",
    given_endings={},
    surname_endings="",
)

GENDER_OF_NAME = {
    name: gender
    for script in (LATIN, CYRILLIC, GREEK)
    for gender, names in script.given_names.items()
    for name in names.split()
}

# Honorifics and phrases that introduce a name. Chinese honorifics follow the name; all others precede it.
_TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Doña г-жа госпожа κυρία".split(),
    MALE: "Mr Sir Herr Herrn Monsieur Señor Sr г-н господин κύριος".split(),
    UNSTATED: [
        "Dr",
        "Prof",
        "Mx",
        "My name is",
        "my name is",
        "ich heiße",
        "Ich heiße",
        "m'appelle",
        "llamo",
    ],
}
GENDER_OF_TITLE = {
    title: gender for gender, titles in _TITLES.items() for title in titles
}
GENDER_OF_HAN_TITLE = {"女士": FEMALE, "小姐": FEMALE, "先生": MALE}

# Words that mark an email address as role-based rather than personal.
ROLE_WORDS = frozenset(
    "admin care contact desk help info office reply resources sales service support team".split()
)

_SCRIPTS = {"Cyrillic": CYRILLIC, "Greek": GREEK, "Han": HAN}


def detect_script(name: str) -> Script:
    return next(
        (
            script
            for label, script in _SCRIPTS.items()
            if regex.match(rf"\p{{{label}}}", name)
        ),
        LATIN,
    )
