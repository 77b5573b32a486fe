"""Incremental account intake: process the forms that are not yet in the store and derive their outputs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from caseloom.operators.joins import hint_shuffle_join
from caseloom.operators.outbox import MessageTemplate
from caseloom.plans.accounts import registry, replies
from caseloom.plans.accounts.requests import (
    USER_FIELDS,
    parse_account_forms,
    with_upload_validation,
)
from caseloom.session import materialize
from caseloom.sources.forms import filter_by_form
from caseloom.sources.store import Append, Merge, Store

# Columns of a processed form that are persisted for later runs.
_REMEMBERED = (
    "seq",
    "submitted_at",
    "business_date",
    "respondent",
    "accepted",
    "user_count",
)
_FORM = ["seq", "business_date"]
_DAILY_FILE = (*USER_FIELDS, "org_id")


@dataclass(frozen=True)
class Intake:
    """The stages of one intake run. Each is computed lazily, and nothing is written to the store until ``commit``."""

    submissions: DataFrame
    lookup_lists: DataFrame
    store: Store
    templates: Mapping[str, MessageTemplate] = field(
        default_factory=replies.TEMPLATES.copy
    )
    reply_to: str = replies.REPLY_TO

    @cached_property
    def checked(self) -> DataFrame:
        """The new forms, with their upload validation results."""
        new_forms = self.store.unseen(
            filter_by_form(self.submissions, "account"), "forms", ["seq"]
        )
        return materialize(
            with_upload_validation(parse_account_forms(new_forms), self.lookup_lists)
        )

    @cached_property
    def registered(self) -> DataFrame:
        """The accounts from earlier runs whose email is requested on a new form."""
        existing_accounts = self.store.read(
            "registry",
            registry.REGISTRY_SCHEMA,
            only=registry.extract_emails(self.checked),
        )
        return (
            materialize(existing_accounts)
            if "registry" in self.store
            else existing_accounts
        )

    @cached_property
    def decided(self) -> DataFrame:
        """The new forms, with their acceptance status."""
        return self.checked.join(hint_shuffle_join(self._decisions), _FORM)

    @cached_property
    def issued(self) -> DataFrame:
        """The new forms, with their acceptance status and assigned IDs."""
        prior_day_index = (
            self.store.read("day_index") if "day_index" in self.store else None
        )
        return self.checked.join(
            hint_shuffle_join(
                materialize(registry.assign_ids(self._decisions, prior_day_index))
            ),
            _FORM,
        )

    @cached_property
    def users(self) -> DataFrame:
        """The rows that this run appends to the registry."""
        return materialize(registry.new_users(self.issued, self.lookup_lists))

    @cached_property
    def originals(self) -> DataFrame:
        """The rejected individual requests, each with the account it duplicates from this or an earlier run."""
        forms = self.store.after(
            "forms", self._remembered, only=self.registered.select("seq")
        )
        return registry.originals(
            self.decided, self.registered.unionByName(self.users), forms
        )

    @cached_property
    def outbox(self) -> DataFrame:
        """The reply messages for this run."""
        return replies.build_replies(
            self.decided, self.originals, self.templates, self.reply_to
        )

    def commit(self) -> None:
        """Write the processed forms, registry, new-user files, day index, processing log and replies in one commit."""
        if self.checked.isEmpty():
            return
        outbox = materialize(self.outbox)
        forms_on_affected_dates = self.store.after(
            "forms", self._remembered, only=self.checked.select("business_date")
        )
        self.store.commit(
            {
                "forms": self._remembered,
                "registry": Append(self.users),
                "new_users": Append(
                    self.users.select("business_date", *_DAILY_FILE),
                    ["business_date"],
                    "csv",
                ),
                "day_index": Merge(
                    registry.day_index(forms_on_affected_dates), ["business_date"]
                ),
                "processing_log": Append(replies.build_audit_log(self.issued, outbox)),
                "reply_outbox": Append(outbox),
            }
        )

    @cached_property
    def _decisions(self) -> DataFrame:
        """The acceptance status of each form. Forms can be large, so only ``checked`` materializes them in full."""
        status_df = registry.with_acceptance_status(self.checked, self.registered)
        return materialize(status_df.select(*_FORM, "email", "accepted", "user_count"))

    @property
    def _remembered(self) -> Append:
        return Append(self.decided.select(*_REMEMBERED))
