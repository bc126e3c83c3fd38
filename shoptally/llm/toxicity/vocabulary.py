"""Word classes for the grammar, with common English, French, German and Spanish words.

Insults are an open class, so these are only a seed list; most are learned from labelled documents.
"""

OTHER = "other"
INSULT = "insult"
INTENSIFIER = "intensifier"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
BREAK = "break"

_WORDS_BY_CLASS = {
    INSULT: """
        asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons
        scum scumbag stupid abruti connard crétin imbécile salaud arschloch dummkopf trottel
        vollidiot estúpido gilipollas idiota imbécil
    """,
    INTENSIFIER: """
        absolute bloody complete damn fucking such total utter espèce sacré elender verdammter
        maldito pedazo
    """,
    VIOLENCE: """
        beat burn choke destroy hang hurt kill murder punch shoot stab strangle égorger frapper
        tuer erschießen töten umbringen verprügeln golpear matar mataré
    """,
    INTENT: "going gonna i'll shall we'll will allons vais werde werden vamos voy",
    TARGET: """
        her him them you you're your yourself te toi tu vous dich dir du euch eres ti tú usted
    """,
    NEGATION: """
        ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't won't wouldn't
        jamais pas kein keine nicht nie niemals jamás nunca
    """,
    REPORT: """
        according alleged called claimed quoted reported said says shouted told wrote déclaré dit
        écrit selon nannte sagte schrieb dijo escribió llamó según
    """,
    QUOTE: '" “ ” „ « »',
    BREAK: "; although but however yet mais aber sondern pero sino",
}

WORD_CLASSES = {
    word: word_class
    for word_class, words in _WORDS_BY_CLASS.items()
    for word in words.split()
}
