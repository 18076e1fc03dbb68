"""Alphabetical stop word lists for four languages. Stop words are frequent in prose but rare in navigation menus."""

ENGLISH = """
    a about after all also an and any are as at be because been but by can could did do for from had has have he
    her him his how i if in into is it its more my no not of on one only or other our out she so some than that
    the their them then there these they this to up was we were what when which who will with would you your
"""

FRENCH = """
    à au aux avec ce ces cette comme dans de des du elle en est et été il ils je la le les leur mais ne nous on
    ont ou où par pas plus pour que qui sa se ses son sont sur tout un une vous y
"""

GERMAN = """
    aber als am an auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat
    ich im in ist mit nach nicht noch nur oder sich sie sind so über um und von vor war werden wie wir wird zu zum
"""

SPANISH = """
    a al como con de del desde el ella en entre es esta este fue ha la las le lo los más me muy no o para pero
    por que se sí sin sobre son su sus también un una y ya
"""

STOP_WORDS = frozenset((ENGLISH + FRENCH + GERMAN + SPANISH).split())
