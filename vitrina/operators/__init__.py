"""DataFrame-to-DataFrame operators.  None of them reads or writes storage;
the jobs in ``vitrina.plans`` wire them to tables and outputs."""
