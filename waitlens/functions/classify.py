"""Job classification and wait labels.

Matching is by case-sensitive substring, as in the scheduler's records: an `options` text
containing 'gpus=' is a GPU job, so 'gpus=10' counts as a single-GPU label ('gpus=1' is a
substring of it) and 'GPUS=1' is not a GPU job at all.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Job classes as stored in the published table.
GPU, ONE_P, MPI, OMP = "GPU", "1-p", "MPI", "OMP"
CLASSES = [GPU, MPI, OMP, ONE_P]

# Report names of the classes: the monthly report calls the one-processor class 'OneP'
# (the overview page calls it '1-P', see overview_class).
REPORT_CLASS = {GPU: "GPU", MPI: "MPI", OMP: "OMP", ONE_P: "OneP"}

# Substrings of granted_pe that make a multi-core job an MPI job.
MPI_PE_MARKERS = ["tasks_per_node", "mpi_", "mpi128"]

# Label prefixes written in front of the queue name, and the class each one means.
LABEL_PREFIXES = [("GPU = 1 ", GPU), ("GPU > 1 ", GPU), ("MPI job ", MPI), ("OMP ", OMP),
                  ("1-p ", ONE_P)]


def is_mpi_subtask(granted_pe: Column, pe_taskid: Column) -> Column:
    """True for an MPI sub-task record: granted_pe contains 'mpi' and pe_taskid is neither
    null nor 'None'. Never null, so a filter on its negation keeps rows with nulls."""
    return F.coalesce(granted_pe.contains("mpi") & pe_taskid.isNotNull() & (pe_taskid != "None"),
                      F.lit(False))


def job_class(options: Column, slots: Column, granted_pe: Column) -> Column:
    """First match wins: GPU request, one slot, MPI parallel environment, otherwise OMP."""
    is_mpi = F.lit(False)
    for marker in MPI_PE_MARKERS:
        is_mpi = is_mpi | F.coalesce(granted_pe.contains(marker), F.lit(False))
    return (F.when(F.coalesce(options.contains("gpus="), F.lit(False)), F.lit(GPU))
            .when(slots == 1, F.lit(ONE_P))
            .when(is_mpi, F.lit(MPI))
            .otherwise(F.lit(OMP)))


def queue_text(qname: Column) -> Column:
    """The queue as written into labels: its name, or 'None' when it is null."""
    return F.coalesce(qname, F.lit("None"))


def wait_label(job_class_col: Column, options: Column, qname: Column) -> Column:
    """'GPU = 1 q', 'GPU > 1 q', 'MPI job q', 'OMP q' or '1-p q'."""
    q = queue_text(qname)
    single_gpu = F.coalesce(options.contains("gpus=1"), F.lit(False))
    prefix = (F.when(job_class_col == GPU, F.when(single_gpu, F.lit("GPU = 1")).otherwise(F.lit("GPU > 1")))
              .when(job_class_col == MPI, F.lit("MPI job"))
              .otherwise(job_class_col))
    return F.concat_ws(" ", prefix, q)


def class_from_label(label: Column) -> Column:
    """The class named by a label's prefix, null without a known prefix."""
    expr = None
    for prefix, cls in LABEL_PREFIXES:
        expr = (F.when(label.startswith(prefix), F.lit(cls)) if expr is None
                else expr.when(label.startswith(prefix), F.lit(cls)))
    return expr


def queue_from_prefixed_label(label: Column) -> Column:
    """The text after a known label prefix, null without one."""
    expr = None
    for prefix, _ in LABEL_PREFIXES:
        rest = F.substring(label, len(prefix) + 1, 1 << 30)
        expr = (F.when(label.startswith(prefix), rest) if expr is None
                else expr.when(label.startswith(prefix), rest))
    return expr


def overview_class_from_label(label: Column) -> Column:
    """Overview class of a label: '1-P', 'GPU', 'MPI', 'OMP' by prefix; other labels pass
    through; null or empty labels give null."""
    return (F.when(label.isNull() | (label == ""), F.lit(None).cast("string"))
            .when(label.startswith("1-p"), F.lit("1-P"))
            .when(label.startswith("GPU"), F.lit("GPU"))
            .when(label.startswith("MPI"), F.lit("MPI"))
            .when(label.startswith("OMP"), F.lit("OMP"))
            .otherwise(label))


def overview_class(job_class_col: Column) -> Column:
    """Overview name of a stored class: '1-P' for 1-p, the class itself otherwise."""
    return F.when(job_class_col == ONE_P, F.lit("1-P")).otherwise(job_class_col)


def report_class(job_class_col: Column) -> Column:
    """Monthly-report name of a stored class: 'OneP' for 1-p, the class itself otherwise."""
    return F.when(job_class_col == ONE_P, F.lit("OneP")).otherwise(job_class_col)


def gpu_tier(label: Column) -> Column:
    """'GPU = 1' for that prefix, 'GPU > 1' for any other 'GPU' prefix, the label otherwise."""
    return (F.when(label.startswith("GPU = 1"), F.lit("GPU = 1"))
            .when(label.startswith("GPU"), F.lit("GPU > 1"))
            .otherwise(label))


def strip_class_words(label: Column) -> Column:
    """The label with every literal 'MPI job ', 'OMP ' and '1-p ' removed."""
    out = label
    for word in ["MPI job ", "OMP ", "1-p "]:
        out = F.replace(out, F.lit(word), F.lit(""))
    return out
