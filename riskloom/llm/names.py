"""Personal names to detect and the surrogates that replace them, by script and gender."""

from dataclasses import dataclass

GENDERS = ("female", "male")

# Honorifics. A capitalised word that follows one is treated as a name.
TITLES = (
    *(
        "Mr",
        "Mrs",
        "Ms",
        "Miss",
        "Dr",
        "Prof",
        "Herr",
        "Frau",
        "Monsieur",
        "Madame",
        "Mme",
    ),
    *("Señor", "Señora", "Sr", "Sra", "Господин", "Госпожа", "Κύριος", "Κυρία"),
)


@dataclass(frozen=True)
class Script:
    """A writing system. Name lists are space-separated, and pairs follow the order of `GENDERS`."""

    name: str
    vowels: str
    consonants: str
    given_names: tuple[str, str]
    stand_ins: tuple[str, str]
    family_endings: tuple[str, str]
    # Regex that matches the feminine form of a family name.
    feminine_family_name: str


SCRIPTS = (
    Script(
        "Latin",
        vowels="aeiou",
        consonants="bcdfghklmnprstvz",
        given_names=(
            "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Hannah Isabel Jane "
            "Jennifer Jessica Julia Laura Linda Lucía Maria María Marie Mary Olivia Patricia "
            "Sabine Sarah Sofia Sophie Susan Ursula",
            "Andreas Antonio Bob Carlos Charles Daniel David François George Hans James Javier "
            "John José Joseph Juan Jürgen Klaus Luis Michael Miguel Paul Peter Philippe Pierre "
            "Richard Robert Stefan Thomas William",
        ),
        stand_ins=(
            "Adela Beatrix Cecilia Clara Daphne Edith Flora Gloria Greta Helga Ingrid Irene "
            "Judith Leonora Lydia Marta Nadia Nora Paula Rosa Selma Tessa Vera Viola",
            "Albert Bruno Caspar Conrad Edgar Emil Felix Gustav Hector Hugo Ivo Jonas Leon "
            "Lorenz Magnus Marcel Nestor Oscar Rafael Ruben Silas Tobias Victor Walter",
        ),
        family_endings=("n", "n"),
        feminine_family_name="(?!)",
    ),
    Script(
        "Cyrillic",
        vowels="аеиоу",
        consonants="бвгдзклмнпрстф",
        given_names=(
            "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей",
        ),
        stand_ins=(
            "Алла Варвара Вера Галина Дарья Зоя Ксения Лариса Лидия Нина Полина Тамара",
            "Аркадий Борис Вадим Глеб Егор Кирилл Лев Матвей Олег Роман Степан Тимофей",
        ),
        family_endings=("нова", "нов"),
        feminine_family_name="(?:[оеё]ва|[иы]на|ая)$",
    ),
    Script(
        "Greek",
        vowels="αειου",
        consonants="βγδζκλμνπρτφ",
        given_names=(
            "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
            "Γεώργιος Γιώργος Δημήτρης Ιωάννης Νίκος",
        ),
        stand_ins=(
            "Αθηνά Δάφνη Ειρήνη Ζωή Θάλεια Κλειώ Λυδία Μυρτώ",
            "Άρης Ηλίας Θωμάς Λουκάς Μάρκος Ορέστης Πέτρος Φώτης",
        ),
        family_endings=("δου", "δης"),
        feminine_family_name="[^ς]$",
    ),
)
