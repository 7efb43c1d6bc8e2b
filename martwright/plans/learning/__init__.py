"""Machine learning models trained on historical marketplace data.

Prediction jobs fit on the training set only and return both training and held-out rows with their
true labels, so accuracy can be evaluated from the output.
"""
