"""Personal name data by script and gender, used to detect names and generate synthetic ones."""

LATIN = "Latin"
CYRILLIC = "Cyrillic"
GREEK = "Greek"
FEMALE, MALE = "female", "male"

# Common given names, excluding those that are also ordinary words.
GIVEN_NAMES = {
    (
        LATIN,
        FEMALE,
    ): """Alice Amanda Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth
        Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Margaret
        Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan""",
    (
        LATIN,
        MALE,
    ): """Ahmed Andreas Andrew Antonio Carlos Charles Daniel David François George
        Jacques James Javier John Joseph José Juan Klaus Lukas Manuel Matthew Michael Miguel
        Mohammed Nicolas Paul Pedro Peter Philippe Pierre Richard Robert Stefan Steven Thomas
        William Wolfgang""",
    (
        CYRILLIC,
        FEMALE,
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        CYRILLIC,
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    (GREEK, FEMALE): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    (GREEK, MALE): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
}

# Honorifics, keyed by implied gender.
TITLES = {
    FEMALE: "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Госпожа",
    MALE: "Herr Monsieur Mr Señor Sr Господин",
    None: "Dr Prof",
}

# Consonants and vowels used to generate synthetic names.
CONSONANTS = {LATIN: "bdfgklmnprstv", CYRILLIC: "бвгдзклмнпрст", GREEK: "βγδζκλμνπρτφχ"}
VOWELS = {LATIN: "aeiou", CYRILLIC: "аеиоу", GREEK: "αειοω"}

# Suffixes for synthetic given names and family names.
GIVEN_ENDINGS = {
    (LATIN, FEMALE): "na",
    (LATIN, MALE): "rd",
    (CYRILLIC, FEMALE): "на",
    (CYRILLIC, MALE): "мир",
    (GREEK, FEMALE): "νία",
    (GREEK, MALE): "νός",
}
FAMILY_ENDINGS = {
    (LATIN, FEMALE): "ley",
    (LATIN, MALE): "ley",
    (CYRILLIC, FEMALE): "кова",
    (CYRILLIC, MALE): "ков",
    (GREEK, FEMALE): "λίδου",
    (GREEK, MALE): "λίδης",
}
# Regex matching the feminine suffixes of Cyrillic and Greek family names.
FEMALE_FAMILY_NAME = "(?:[аяαάηή]|ου|ού)$"
