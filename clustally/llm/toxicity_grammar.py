"""Grammar for detecting abusive clauses, composed of five small transducers over word classes.

Each stage passes through symbols it does not rewrite. ``BREAK`` ends a clause and resets them all.

=========================  ========================  ======
Clause                     Match                     Weight
=========================  ========================  ======
what an idiot              ``ABUSE``                 1
you are a total idiot      ``ABUSE``                 3.75
you are such a pig         ``ABUSE``                 2.5
you can feed the pig       none
I will hurt you            ``ABUSE``                 5
I will kill the process    none
you are not an idiot       ``SOFTENED``              0.125
they called me an idiot    ``SOFTENED``              0.1
=========================  ========================  ======
"""

from __future__ import annotations

from functools import reduce

from clustally.llm.transducers import Arc, ArcTable, Transducer

# Input classes for words and punctuation, followed by symbols that only transducers emit.
N_CLASSES = 15
PLAIN, BREAK, QUOTE, INSULT, SLIGHT, INTENSIFIER, FILLER, COPULA, TARGET_AND_COPULA = (
    range(9)
)
INTENT, VIOLENCE, TARGET, SELF, NEGATION, REPORT = range(9, N_CLASSES)
HARM, MENACE, ABUSE, SOFTENED = range(N_CLASSES, N_CLASSES + 4)

# Lexicon for each class in English, German, French and Spanish.
CLASS_WORDS = {
    BREAK: [".", "!", "?", ";", "\n"],
    QUOTE: ['"'],
    INSULT: """
        asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons
        scumbag stupid
        arschloch dummkopf trottel vollidiot
        abruti connard crétin imbécile salaud
        estúpido gilipollas idiota imbécil pendejo
    """.split(),
    SLIGHT: """
        brainless clown disgrace disgusting dumb failure filth fool freak garbage parasite pathetic
        pig rat scum trash ugly useless vermin worthless
        abschaum dumm erbärmlich hässlich müll ratte schwein versager wertlos
        déchet minable nul nulle ordure pathétique porc
        asqueroso basura cerdo escoria inútil patético payaso rata
    """.split(),
    FILLER: """
        a an and just really so such
        ein eine einfach nur und
        et tellement un une vraiment
        muy tan una y
    """.split(),
    COPULA: "are look sound were bist seid es êtes".split(),
    TARGET_AND_COPULA: "you're t'es eres".split(),
    INTENSIFIER: """
        absolute complete damn filthy fucking total utter
        dreckiger verdammter
        espèce putain
        maldito puto
    """.split(),
    INTENT: "gonna i'll shall should we'll will werde werden allons vais vamos voy".split(),
    VIOLENCE: """
        choke hang hurt kill murder punch shoot stab strangle
        erschießen töten umbringen
        buter frapper tuer
        golpear matar
    """.split(),
    TARGET: "you your dich dir du euch te toi tu vous tú usted".split(),
    SELF: "yourself yourselves".split(),
    NEGATION: """
        ain't aren't don't isn't never not wasn't won't wouldn't
        kein keine nicht nie
        jamais pas
        no nunca
    """.split(),
    REPORT: """
        called claimed quoted said says shouted wrote yelled
        nannte sagte schrieb
        dit traité écrit
        dijo escribió llamó
    """.split(),
}

STRESSED = 1.5
TARGETED = 2.5
THREATENING = 5.0
NEGATED = 0.05
REPORTED = 0.1
# Default and short scope: the number of subsequent tokens that a trigger word affects.
REACH, SHORT_REACH = 4, 2


def build_grammar() -> ArcTable:
    """Compose the five transducers into a single transition table."""
    stages = [
        Transducer((False, PLAIN), _insult_arc),
        Transducer(0, _threat_arc),
        Transducer((0, PLAIN, 0), _target_arc),
        Transducer(0, _negation_arc),
        Transducer((False, False), _reported_speech_arc),
    ]
    return reduce(Transducer.then, stages).tabulate(N_CLASSES)


def _insult_arc(state: tuple[bool, int], symbol: int) -> Arc:
    """Tag insults as ``ABUSE``, with extra weight right after an intensifier or another insult.

    Slights also have benign uses, so they only count as a predicate of the target ("you are ...").
    """
    intensified, context = state
    if symbol == TARGET_AND_COPULA:
        return (False, COPULA), TARGET, 1.0
    is_predicate = context == COPULA and symbol in (
        FILLER,
        INTENSIFIER,
        NEGATION,
        INSULT,
        SLIGHT,
    )
    if is_predicate or (context, symbol) == (TARGET, COPULA):
        context = COPULA
    else:
        context = TARGET if symbol == TARGET else PLAIN
    if symbol == INSULT or (symbol == SLIGHT and is_predicate):
        return (True, context), ABUSE, STRESSED if intensified else 1.0
    return (symbol == INTENSIFIER, context), symbol, 1.0


def _threat_arc(intent: int, symbol: int) -> Arc:
    """Tag a violent verb as ``MENACE`` within the scope of an intent word, otherwise ``HARM``."""
    if symbol == VIOLENCE:
        return 0, MENACE if intent else HARM, 1.0
    return _remaining_scope(intent, symbol, INTENT), symbol, 1.0


def _target_arc(state: tuple[int, int, int], symbol: int) -> Arc:
    """Upweight targeted abuse, and count violence as abuse only when it has a target."""
    target_scope, pending_symbol, pending_scope = state
    output, weight = symbol, 1.0
    if symbol == ABUSE and target_scope:
        weight = TARGETED
    elif symbol == TARGET and pending_symbol == ABUSE:
        output, weight = ABUSE, TARGETED - 1
    elif (
        (symbol == MENACE and target_scope)
        or (symbol == TARGET and pending_symbol == MENACE)
        or (symbol == SELF and pending_symbol in (HARM, MENACE))
    ):
        output, weight = ABUSE, THREATENING

    if symbol in (ABUSE, MENACE) and not target_scope or symbol == HARM:
        pending_symbol = symbol
        pending_scope = SHORT_REACH
    elif pending_scope > 1 and symbol != BREAK and output != ABUSE:
        pending_scope -= 1
    else:
        pending_symbol, pending_scope = PLAIN, 0
    return (
        (_remaining_scope(target_scope, symbol, TARGET), pending_symbol, pending_scope),
        output,
        weight,
    )


def _negation_arc(negated: int, symbol: int) -> Arc:
    """Downweight abuse within the scope of a negation."""
    next_state = _remaining_scope(negated, symbol, NEGATION)
    if symbol == ABUSE and negated:
        return next_state, SOFTENED, NEGATED
    return next_state, symbol, 1.0


def _reported_speech_arc(state: tuple[bool, bool], symbol: int) -> Arc:
    """Downweight abuse that is quoted or follows a reporting verb in the same clause."""
    reported, quoted = state
    if symbol == BREAK:
        return (False, False), symbol, 1.0
    if symbol == ABUSE and (reported or quoted):
        return state, SOFTENED, REPORTED
    return (reported or symbol == REPORT, quoted != (symbol == QUOTE)), symbol, 1.0


def _remaining_scope(remaining: int, symbol: int, trigger: int) -> int:
    """Return the number of tokens left in the scope of the clause's most recent ``trigger``."""
    if symbol == trigger:
        return REACH
    return 0 if symbol == BREAK else max(remaining - 1, 0)
