"""Word classes (gazetteers) for words that tend to precede, start or end a PII span.

The tagger uses a word's class as a feature alongside the word itself, so what it learns from some
members of a class generalises to the rest. All words are lowercase, and the classes are disjoint.
"""

WORD_CLASSES = {
    "title": """
        mr mrs ms miss mx dr doctor prof professor rev judge officer
        herr frau monsieur madame mme mlle señor señora sra
    """.split(),
    "greeting": """
        dear hi hello hey sincerely regards cheers thanks attn
        hallo liebe lieber bonjour chère hola estimado estimada
    """.split(),
    # Common given names in several languages, excluding those that are also ordinary words.
    "given": """
        aisha alejandro alexander ali alice amanda amit amy ana andrea andreas andrew angela anil
        anita anna anne anthony antonio arjun barbara ben brian camille carlos carmen carol
        catherine charles chloe chris christopher claire claudia daniel david deborah deepak diego
        donald edward elena elizabeth emily emma eric fatima francisco françois george giulia
        giuseppe hannah hans helen henry hiroshi isabel isabelle ivan jacob jacques james jane
        jason javier jean jennifer jessica john jonathan jorge jose joseph joshua josé juan julia
        julie jürgen karen kenneth kevin klaus laura linda lisa lucas lucia luis manuel margaret
        maria marie martin mary matthew melissa michael michel michelle miguel mohammed monika
        muhammad nancy natalia nathalie neha nicolas olga oliver olivia omar pablo patricia patrick
        paul pedro peter petra philippe pierre pooja priya rachel rahul rajesh ravi rebecca richard
        robert ryan sabine samuel sandra sanjay sarah sofia sophie stefan stephen steven sunita
        susan thomas timothy tom ursula victoria wei william wolfgang yuki
    """.split(),
    # Words that can follow a title or greeting but are not names.
    "common": """
        who what which when where why how the and or of is was no not you your my our this that
        there all everyone again sir madam team customer customers reader readers friend friends
        colleague colleagues member members editor user world
    """.split(),
    "street": """
        street st road rd avenue ave lane drive boulevard blvd court place square way terrace
        crescent parkway highway marg
    """.split(),
    "road": "rue calle avenida chemin allée impasse paseo plaza piazza".split(),
    "phone": """
        call phone tel telephone fax mobile cell ring dial hotline telefon téléphone teléfono
    """.split(),
    "credential": """
        token secret password key passwd pwd passphrase apikey credential credentials bearer
        passwort contraseña
    """.split(),
    # Words that precede a non-personal number or identifier.
    "label": """
        version page order commit isbn invoice ticket serial part item release build checksum
        chapter section figure
    """.split(),
}
