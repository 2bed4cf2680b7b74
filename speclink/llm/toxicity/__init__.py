"""A toxicity classifier trained by weak supervision (Ratner et al., 2016).

``voters`` defines noisy labeling functions (LFs) based on lexicons and regexes. The ``label_model`` estimates their
accuracies and correlations from their votes on the whole corpus, and assigns each document a toxicity probability.
The linear ``classifier`` is trained on these soft labels and scores texts using only their ``terms`` as features.
"""
