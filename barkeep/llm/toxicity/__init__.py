"""Score texts for toxicity using weak supervision (Ratner et al., 2016).

Lexicon and pattern labelling functions (voters) vote on every document, a generative label model converts the votes
into probabilistic labels, and a linear classifier is trained on those labels. `classifier.train` runs all three steps.
"""
