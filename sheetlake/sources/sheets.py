"""Sheet specifications: which sheet, which decoded table, which header map and rules.

A spec says how one kind of sheet is read and landed. Header maps give, in map
order, the header text of a sheet's column and the column name it lands under;
they are the project's fixed vocabulary and must match the workbooks exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

# Read modes: "text" keeps every cell as text; "inferred" picks one type per column.
TEXT, INFERRED = "text", "inferred"
# Rename modes: "exact" (case-sensitive, all at once), "sequential" (case-insensitive, in
# map order), "positional" (declared names bound by position, headers ignored), "none".
EXACT, SEQUENTIAL, POSITIONAL, NO_RENAME = "exact", "sequential", "positional", "none"
# Renderings of the landed text: "nan" (text mode, missing -> nan), "sentinels" (inferred,
# rendered like a Python data frame turned to text), "cast" (inferred, then Spark's cast).
RENDER_NAN, RENDER_SENTINELS, RENDER_CAST = "nan", "sentinels", "cast"


@dataclass(frozen=True)
class SheetSpec:
    """How one sheet is found, named, typed, rendered and landed."""

    key: str
    sheet: str
    table: str
    dataset: str
    header_map: tuple[tuple[str, str], ...]
    rename: str
    read_mode: str
    render: str
    empty_raises: bool = True
    declared_columns: tuple[str, ...] = ()
    landed_columns: tuple[str, ...] = ()

    @property
    def value_columns(self) -> list[str]:
        """The mapped columns in sheet order, as the decoded table holds them."""
        return [mapped for _, mapped in self.header_map]

    @property
    def output_columns(self) -> list[str]:
        """Column names of the landed dataset."""
        return list(self.landed_columns or self.declared_columns) or self.value_columns


# Contracts sheet; the sheet name really ends with a space.
CONTRACTS = SheetSpec(
    key="contracts", sheet="dContratos ", table="contract_rows", dataset="dContratos",
    header_map=(
        ("ID_contrato_elaw", "id_contrato_elaw"),
        ("fornecedor", "fornecedor"),
        ("CNPJ_Fornecedor", "cnpj_fornecedor"),
        ("Contratante", "contratante"),
        ("CNPJ_Contratante", "cnpj_contratante"),
        ("PROPOSTA", "proposta"),
        ("Data inicio_contrato", "data_inicio_contrato"),
        ("Data fim_contrato", "data_fim_contrato"),
        ("Indice_Reajuste", "indice_reajuste"),
        ("ID_Item_Contrato", "id_item_contrato"),
        ("Item do contrato", "item_contrato"),
        ("PRODUTO", "produto"),
        ("ID Item Planejado", "id_item_planejado"),
        ("Data inicio_item", "data_inicio_item"),
        ("Data fim_item", "data_fim_item"),
        ("Tempo_item_contrato", "tempo_item_contrato"),
        ("Qtd_item", "qtd_item"),
        ("unid_medida", "unidade_medida"),
        ("Preco_unit", "preco_unit"),
        ("Valor_total_sem_imposto", "valor_total_sem_imposto"),
        ("Valor_perc_cobrado_fornec", "valor_perc_cobrado_fornec"),
        ("Valor_base_calculo_imposto", "valor_base_calculo_imposto"),
        ("Perc_tributos", "perc_tributos"),
        ("Valor_tributos", "valor_tributos"),
        ("Valor_total_bruto_item", "valor_total_bruto_item"),
        ("tipo de cobrança", "tipo_cobranca"),
        ("Valor consumido", "valor_consumido"),
        ("ID_Orcamento /Ordem (índice)", "id_orcamento"),
        ("Observação", "observacao"),
    ),
    rename=EXACT, read_mode=TEXT, render=RENDER_NAN,
)

# Suppliers sheet.
SUPPLIERS = SheetSpec(
    key="suppliers", sheet="Fornecedores", table="supplier_rows", dataset="Fornecedores",
    header_map=(
        ("ID Fornecedor", "id_fornecedor"),
        ("FORNECEDOR", "fornecedor"),
        ("CNPJ_Fornecedor", "cnpj_fornecedor"),
        ("Endereço", "endereco"),
        ("Cidade", "cidade"),
        ("Estado", "estado"),
    ),
    rename=EXACT, read_mode=TEXT, render=RENDER_NAN,
)

# Budget sheet.
BUDGET = SheetSpec(
    key="budget", sheet="dOrcamento", table="budget_rows", dataset="dOrcamento",
    header_map=(
        ("ID_Orcamento /Ordem (índice)", "id_orcamento"),
        ("Data (use sempre dia 1)", "data_inicio"),
        ("Data fim", "data_fim"),
        ("Data_faturamento", "data_faturamento"),
        ("Serviço", "servico"),
        ("Descrição", "descricao"),
        ("Responsável", "responsavel"),
        ("Solicitado por", "solicitado_por"),
        ("Valor_Orcado", "valor_orcado"),
        ("ID_Conta", "id_conta"),
        ("Status", "status"),
        ("Obs", "obs"),
    ),
    rename=SEQUENTIAL, read_mode=INFERRED, render=RENDER_CAST,
)

# Planned-spend sheet; the sheet name has a capital L.
PLANNED = SheetSpec(
    key="planned", sheet="fPLanejado", table="planned_rows", dataset="fPLanejado",
    header_map=(
        ("ID Fornecedor", "id_fornecedor"),
        ("FORNECEDOR", "fornecedor"),
        ("ID Item Planejado", "id_item_planejado"),
        ("Item Planejado", "item_planejado"),
        ("ID_Orcamento /Ordem (índice)", "id_orcamento"),
        ("Data_Competência", "data_competencia"),
        ("Data_faturamento", "data_faturamento"),
        ("Preço", "preco"),
        ("Observação", "observacao"),
        ("É DESPESA ANTECIPADA", "e_despesa_antecipada"),
        ("RATEIO", "rateio"),
        ("PROPOSTA", "proposta"),
        ("PRODUTO", "produto"),
        ("PO", "po"),
    ),
    rename=SEQUENTIAL, read_mode=INFERRED, render=RENDER_SENTINELS,
)

# Purchase-order sheet. Columns are bound by position to the declared names, so the
# map's last two entries (looking for the header texts) never apply.
PURCHASE_ORDERS = SheetSpec(
    key="purchase_orders", sheet="PO", table="po_rows", dataset="PO",
    header_map=(
        ("PO", "po"),
        ("RC", "rc"),
        ("FOLHA DE SERVIÇO", "folha_servico"),
        ("VALOR PO", "valor_po"),
    ),
    rename=POSITIONAL, read_mode=TEXT, render=RENDER_NAN, empty_raises=False,
    declared_columns=("PO", "RC", "FOLHA_DE_SERVICO", "VALOR_PO"),
    landed_columns=("po", "rc", "FOLHA_DE_SERVICO", "VALOR_PO"),
)

# Actual-payments sheet, the largest one.
ACTUALS = SheetSpec(
    key="actuals", sheet="fRealizado", table="payment_rows", dataset="fRealizado",
    header_map=(
        ("ID_Conta", "id_conta"),
        ("ID_Contrato", "id_contrato"),
        ("ID_Item_Contrato", "id_item_contrato"),
        ("Objeto do contrato", "objeto_contrato"),
        ("ID Item Planejado", "id_item_planejado"),
        ("ID_Orcamento /Ordem (índice)", "id_orcamento"),
        ("FORNECEDOR", "fornecedor"),
        ("ID REF DO FORNECEDOR", "id_ref_fornecedor"),
        ("NF", "nf"),
        ("TASK RC", "task_rc"),
        ("RC", "rc"),
        ("PO", "po"),
        ("FOLHA DE SERVIÇO", "folha_servico"),
        ("PROPOSTA", "proposta"),
        ("PRODUTO", "produto"),
        ("É DESPESA ANTECIPADA", "e_despesa_antecipada"),
        ("RATEIO", "rateio"),
        ("Data de Competência", "data_competencia"),
        ("Valor pago", "valor_pago"),
        ("Data de Pagamento Real", "data_pagamento_real"),
        ("Observação", "observacao"),
    ),
    rename=SEQUENTIAL, read_mode=INFERRED, render=RENDER_SENTINELS,
)

# Registry workbooks hold one sheet; its headers are kept as they are.
REGISTRY = SheetSpec(
    key="registry", sheet="Sheet1", table="registry_rows", dataset="cadastro_unificado",
    header_map=(
        ("ID", "id"),
        ("Razão Social", "razao_social"),
        ("Saldo", "saldo"),
        ("Segmento", "segmento"),
        ("Ativo", "ativo"),
    ),
    rename=NO_RENAME, read_mode=INFERRED, render=RENDER_CAST,
)

FINANCE_SHEETS = (CONTRACTS, SUPPLIERS, BUDGET, PLANNED, PURCHASE_ORDERS, ACTUALS)
ALL_SHEETS = FINANCE_SHEETS + (REGISTRY,)
BY_SHEET_NAME = {spec.sheet: spec for spec in ALL_SHEETS}

# Landing folders by workbook kind, and the sheets each kind must hold.
FINANCE_PREFIX = "landing/financeiro/"
REGISTRY_PREFIX = "landing/cadastros/"
REQUIRED_SHEETS = {
    FINANCE_PREFIX: tuple(spec.sheet for spec in FINANCE_SHEETS),
    REGISTRY_PREFIX: (REGISTRY.sheet,),
}
