WITH audit_window AS ${open_audit_window}
FROM ${transition_audit}
