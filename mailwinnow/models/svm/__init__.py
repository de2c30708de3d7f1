"""Soft-margin SVMs with linear, RBF and cubic kernels, on sparse rows of `indices` and `values`.

MLlib has no kernel SVM, fits one configuration at a time and keeps all weights in one process. Here
a whole hyperparameter grid shares each pass over the training rows, and weight vectors that are too
large to broadcast stay distributed.
"""

from mailwinnow.models.svm.model import Svm, SvmModel
from mailwinnow.models.svm.training import fit_svms

__all__ = ["Svm", "SvmModel", "fit_svms"]
